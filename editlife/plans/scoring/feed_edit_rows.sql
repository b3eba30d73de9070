SELECT DISTINCT
    revision_id,
    page_id,
    title,
    parent_id,
    CASE WHEN f.contributor.username <> '' THEN f.contributor.username ELSE f.contributor.ip END AS contributor,
    coalesce(f.contributor.username <> '', false) AS is_registered,
    edited_at,
    floor(epoch_us(edited_at) / 1e6)::BIGINT AS start_epoch,
    text
FROM revision_feed AS f
WHERE ns = 0 AND edited_at IS NOT NULL

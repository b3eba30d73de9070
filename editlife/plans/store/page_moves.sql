SELECT * EXCLUDE (published_at), lag(new_ns) OVER history AS old_ns, lag(new_title) OVER history AS old_title
FROM (
    SELECT DISTINCT
        page_id,
        revision_id,
        CASE WHEN f.contributor.username <> '' THEN f.contributor.username ELSE f.contributor.ip END AS contributor,
        floor(epoch_us(edited_at) / 1e6)::BIGINT AS start_epoch,
        ns AS new_ns,
        title AS new_title,
        published_at
    FROM revision_feed AS f
    WHERE ns IS NOT NULL AND title IS NOT NULL
)
WINDOW history AS (PARTITION BY page_id ORDER BY published_at, revision_id)
QUALIFY old_ns <> new_ns OR old_title <> new_title

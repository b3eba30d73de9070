SELECT
    page_id,
    ns,
    title,
    r.id AS revision_id,
    r.parentid AS parent_id,
    CASE WHEN r.contributor.username <> '' THEN r.contributor.username ELSE r.contributor.ip END AS contributor,
    coalesce(r.contributor.username <> '', false) AS is_registered,
    floor(epoch_us(r.timestamp) / 1e6)::BIGINT AS start_epoch,
    r.timestamp AS saved_at,
    r.contributor.username AS username,
    r.contributor.ip AS ip,
    r.text AS text
FROM (SELECT id AS page_id, ns, title, unnest(revision) AS r FROM page_histories)

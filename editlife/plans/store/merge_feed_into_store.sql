-- uses: stored_revision_rows
WITH delivered AS (
    SELECT DISTINCT page_id, revision_id, edited_at, EXISTS (
        SELECT 1 FROM stored_revision_rows AS s WHERE s.page_id = f.page_id AND s.revision_id = f.revision_id
    ) AS is_held
    FROM revision_feed AS f
),
merged AS (
    SELECT page_id, count(DISTINCT revision_id) AS revisions_after, max(saved_at) AS latest
    FROM (
        SELECT page_id, revision_id, saved_at FROM stored_revision_rows
        UNION ALL
        SELECT page_id, revision_id, edited_at FROM delivered WHERE NOT is_held
    )
    GROUP BY page_id
)
SELECT
    page_id,
    page_id NOT IN (SELECT id FROM page_histories WHERE id IS NOT NULL) AS is_new_page,
    count(*) FILTER (NOT is_held) AS inserted,
    count(*) FILTER (is_held) AS already_stored,
    revisions_after,
    floor(epoch_us(latest) / 1e6)::BIGINT AS last_epoch
FROM delivered
JOIN merged USING (page_id)
GROUP BY page_id, revisions_after, latest

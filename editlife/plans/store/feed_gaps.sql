-- uses: stored_revision_rows
SELECT
    page_id,
    parent_id AS revision_id,
    count(DISTINCT f.revision_id) AS children,
    floor(epoch_us(min(published_at)) / 1e6)::BIGINT AS noticed_epoch
FROM revision_feed AS f
WHERE parent_id IS NOT NULL
    AND NOT EXISTS (FROM revision_feed AS p WHERE p.page_id = f.page_id AND p.revision_id = f.parent_id)
    AND NOT EXISTS (FROM stored_revision_rows AS p WHERE p.page_id = f.page_id AND p.revision_id = f.parent_id)
GROUP BY page_id, parent_id

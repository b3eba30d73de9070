-- uses: feed_edit_rows
SELECT
    floor(start_epoch / 3600)::BIGINT * 3600 AS hour_start,
    is_registered,
    count(*) AS edits,
    count(DISTINCT page_id) AS pages,
    count(DISTINCT contributor) AS contributors
FROM feed_edit_rows
GROUP BY ALL

-- uses: feed_edit_rows
SELECT page_id, window_start, count(*) AS edits, count(DISTINCT contributor) AS contributors
FROM (SELECT *, (floor(start_epoch / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start FROM feed_edit_rows)
GROUP BY page_id, window_start
HAVING edits >= 4 AND contributors >= 2

-- uses: feed_edit_rows
SELECT contributor, sum(life)::BIGINT AS score_sum, avg(life) AS score_avg, count(*) AS score_count
FROM (
    SELECT
        contributor,
        lead(start_epoch, 1, 1617235200) OVER (PARTITION BY page_id ORDER BY start_epoch, revision_id) - start_epoch AS life
    FROM feed_edit_rows
    WHERE start_epoch <= 1617235200
)
GROUP BY contributor

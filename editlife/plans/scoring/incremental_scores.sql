-- uses: clean_edits, feed_edit_rows
WITH held AS (
    SELECT page_id, revision_id, contributor, start_epoch FROM clean_edits
    UNION ALL
    SELECT page_id, revision_id, contributor, start_epoch
    FROM feed_edit_rows
    ANTI JOIN clean_edits USING (page_id, revision_id)
    WHERE start_epoch <= 1617235200
),
lives AS (
    SELECT
        contributor,
        lead(start_epoch, 1, 1617235200) OVER (PARTITION BY page_id ORDER BY start_epoch, revision_id) - start_epoch AS life
    FROM held
)
SELECT contributor, sum(life)::BIGINT AS score_sum, avg(life) AS score_avg, count(*) AS score_count
FROM lives
GROUP BY contributor

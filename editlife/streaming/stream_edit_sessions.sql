-- uses: feed_edit_rows
WITH spaced AS (
    SELECT *, start_epoch - lag(start_epoch) OVER (PARTITION BY contributor ORDER BY start_epoch) > 1800 AS begins
    FROM feed_edit_rows
    WHERE contributor IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY contributor ORDER BY start_epoch) AS session_no
    FROM spaced
)
SELECT
    contributor,
    min(start_epoch) AS session_start,
    max(start_epoch) AS session_end,
    count(*) AS edits,
    count(DISTINCT page_id) AS pages
FROM numbered
GROUP BY contributor, session_no

-- uses: clean_edits
SELECT
    contributor,
    count(*) OVER burst AS peak_edits,
    start_epoch AS peak_start,
    count(DISTINCT page_id) OVER burst AS peak_pages,
    count(*) OVER (PARTITION BY contributor) AS edits
FROM clean_edits
WHERE contributor IS NOT NULL
WINDOW burst AS (PARTITION BY contributor ORDER BY start_epoch RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING)

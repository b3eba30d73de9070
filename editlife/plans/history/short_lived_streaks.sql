-- uses: clean_edits
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY contributor ORDER BY start_epoch, page_id, revision_id)
        - row_number() OVER (PARTITION BY contributor, is_short ORDER BY start_epoch, page_id, revision_id) AS island
    FROM clean_edits
    WHERE contributor IS NOT NULL
)
SELECT
    contributor,
    row_number() OVER (PARTITION BY contributor ORDER BY island) AS streak_no,
    count(*) AS edits,
    count(DISTINCT page_id) AS pages,
    min(start_epoch) AS first_epoch,
    max(start_epoch) AS last_epoch
FROM numbered
WHERE is_short
GROUP BY contributor, island
HAVING count(*) >= 3

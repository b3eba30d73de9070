-- uses: clean_edits
SELECT *
FROM (
    SELECT *, lag(position) OVER (PARTITION BY page_id, text ORDER BY position) AS restored_position
    FROM clean_edits
    WHERE text IS NOT NULL
)
WHERE position - restored_position BETWEEN 2 AND 16

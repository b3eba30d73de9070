-- uses: clean_edits
WITH standings AS (
    SELECT
        page_id,
        contributor,
        count(*) OVER (PARTITION BY page_id) AS used,
        rank() OVER (PARTITION BY page_id ORDER BY life) - 1 AS smaller,
        count(*) OVER (PARTITION BY page_id, life) AS equal
    FROM clean_edits
    WHERE NOT is_live
)
SELECT contributor, count(*) AS edits, count(DISTINCT page_id) AS pages, avg((smaller + equal / 2) / used) AS mean_standing
FROM standings
WHERE used >= 5 AND contributor IS NOT NULL
GROUP BY contributor

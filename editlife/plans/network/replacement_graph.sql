-- uses: clean_edits
SELECT
    contributor AS replaced,
    next_contributor AS replacer,
    count(*) AS replacements,
    count(*) FILTER (life < 3600) AS quick_replacements,
    count(DISTINCT page_id) AS pages,
    avg(life) AS mean_life
FROM clean_edits
WHERE contributor <> next_contributor
GROUP BY ALL

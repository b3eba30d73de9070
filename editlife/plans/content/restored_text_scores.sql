-- uses: clean_edits
WITH versions AS (
    SELECT first(contributor ORDER BY position) AS contributor, count(*) AS edits, sum(life) AS life
    FROM clean_edits
    GROUP BY page_id, text, if(text IS NULL, position, 0)
)
SELECT
    contributor,
    count(*) AS versions,
    count(*) FILTER (edits > 1) AS repeated_versions,
    sum(life)::BIGINT AS score_sum,
    avg(life) AS score_avg
FROM versions
GROUP BY contributor

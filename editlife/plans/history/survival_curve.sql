-- uses: clean_edits
WITH steps AS (
    SELECT
        is_registered,
        life,
        (sum(count(*)) OVER (PARTITION BY is_registered ORDER BY life DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT is_live) AS replaced
    FROM clean_edits
    GROUP BY is_registered, life
)
SELECT *, product(1 - replaced / at_risk) OVER (PARTITION BY is_registered ORDER BY life) AS survival
FROM steps
WHERE replaced > 0

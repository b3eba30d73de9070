-- uses: clean_edits
WITH newcomers AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM clean_edits AS later
        WHERE later.is_registered
            AND later.contributor = debut.contributor
            AND later.start_epoch - debut.start_epoch BETWEEN 30 * 86400 AND 365 * 86400
    ) AS came_back
    FROM (
        SELECT * FROM clean_edits WHERE is_registered
        QUALIFY row_number() OVER (PARTITION BY contributor ORDER BY start_epoch, page_id, revision_id) = 1
    ) AS debut
    WHERE 1602528423 - start_epoch >= 365 * 86400
)
SELECT
    year(started_at)::INT AS cohort_year,
    is_short AS first_short_lived,
    count(*) AS newcomers,
    count(*) FILTER (came_back) AS returned,
    avg(came_back::INT) AS return_rate
FROM newcomers
GROUP BY ALL

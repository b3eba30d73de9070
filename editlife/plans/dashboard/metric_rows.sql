-- uses: score_contributors
SELECT *
FROM (
    SELECT
        contributor,
        is_registered,
        unnest(['Sum', 'Avg', 'Count']) AS metric,
        unnest([score_sum::DOUBLE, score_avg, score_count::DOUBLE]) AS value
    FROM score_contributors
)
WHERE value IS NOT NULL

-- uses: metric_rows
SELECT
    metric,
    (row_number() OVER (PARTITION BY metric ORDER BY value DESC, contributor, is_registered))::INT AS place,
    contributor,
    is_registered,
    value AS metric_value
FROM metric_rows
WHERE contributor IS NOT NULL
QUALIFY place <= 100

-- uses: metric_rows
SELECT
    metric,
    is_registered,
    count(*) AS contributors,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.99) AS p99,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM metric_rows
GROUP BY metric, is_registered

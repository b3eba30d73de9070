-- uses: metric_rows
WITH bounded AS (
    SELECT *, min(value) OVER (PARTITION BY metric) AS lo, max(value) OVER (PARTITION BY metric) AS hi
    FROM metric_rows
),
binned AS (
    SELECT *, if(hi = lo, 0, least(19, floor((value - lo) * 20 / (hi - lo))))::INT AS bin
    FROM bounded
)
SELECT
    metric,
    is_registered,
    bin,
    lo + bin * (hi - lo) / 20 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
    count(*) AS contributors
FROM binned
GROUP BY ALL

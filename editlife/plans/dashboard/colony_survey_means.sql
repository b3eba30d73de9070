WITH records AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS f
    FROM colony_lines
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){6}')
)
SELECT
    f[1] AS state,
    f[2] AS ansi,
    f[3] AS affected_by,
    try_cast(f[4] AS INT) AS year,
    f[5] AS state_code,
    avg(try_cast(nullif(f[6], 'NaN') AS DOUBLE)) AS mean_pct
FROM records
WHERE NOT list_contains(f[1:5], '')
    AND regexp_full_match(f[4], '[0-9]{4}')
    AND regexp_full_match(f[6], '|NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
GROUP BY ALL

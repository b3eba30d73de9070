-- uses: clean_edits
WITH dealt AS (
    SELECT contributor, life, dense_rank() OVER (PARTITION BY contributor ORDER BY page_id) AS place
    FROM clean_edits
    WHERE contributor IS NOT NULL
),
halves AS (
    SELECT
        pow(2, floor(log2(max(place))))::BIGINT AS min_pages,
        (sum(life) FILTER (place % 2 = 1))::DOUBLE / count(*) FILTER (place % 2 = 1) AS one,
        (sum(life) FILTER (place % 2 = 0))::DOUBLE / count(*) FILTER (place % 2 = 0) AS other
    FROM dealt
    GROUP BY contributor
    HAVING max(place) >= 2
),
ranked AS (
    SELECT
        min_pages,
        rank() OVER (PARTITION BY min_pages ORDER BY one) + (count(*) OVER (PARTITION BY min_pages, one) - 1) / 2 AS x,
        rank() OVER (PARTITION BY min_pages ORDER BY other) + (count(*) OVER (PARTITION BY min_pages, other) - 1) / 2 AS y
    FROM halves
)
SELECT
    min_pages,
    count(*) AS contributors,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ranked
GROUP BY min_pages

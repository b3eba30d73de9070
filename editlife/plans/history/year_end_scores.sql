-- uses: new_years
SELECT
    year - 1 AS year,
    contributor,
    sum(least(life, instant - start_epoch))::BIGINT AS score_sum,
    avg(least(life, instant - start_epoch)) AS score_avg,
    count(*) AS score_count
FROM clean_edits
JOIN new_years ON start_epoch < instant
WHERE contributor IS NOT NULL
GROUP BY ALL

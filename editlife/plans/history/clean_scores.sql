-- uses: clean_edits
SELECT
    contributor,
    is_registered,
    sum(life)::BIGINT AS score_sum,
    avg(life) AS score_avg,
    count(*) AS score_count,
    median(life::DOUBLE) AS median_life,
    count(DISTINCT page_id) AS pages,
    count(*) FILTER (is_live) AS live_edits
FROM clean_edits
WHERE contributor IS NOT NULL
GROUP BY contributor, is_registered

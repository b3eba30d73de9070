-- uses: revision_lifetimes
SELECT DISTINCT
    contributor,
    is_registered,
    (sum(life) OVER same_name)::BIGINT AS score_sum,
    (sum(life) OVER same_name)::DOUBLE / nullif(count(life) OVER same_name, 0) AS score_avg,
    count(life) OVER same_name AS score_count
FROM revision_lifetimes
WINDOW same_name AS (PARTITION BY contributor)

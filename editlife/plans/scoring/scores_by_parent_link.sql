-- uses: first_children
SELECT
    contributor,
    sum(linked_life)::BIGINT AS score_sum,
    avg(linked_life) AS score_avg,
    count(*) AS score_count,
    count(*) FILTER (child_id IS NULL) AS childless
FROM first_children
GROUP BY contributor

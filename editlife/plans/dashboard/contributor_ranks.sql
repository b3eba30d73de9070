-- uses: score_contributors
SELECT
    contributor,
    is_registered,
    rank() OVER (ORDER BY score_sum DESC) AS sum_rank,
    rank() OVER (ORDER BY score_avg DESC) AS avg_rank,
    rank() OVER (ORDER BY score_count DESC) AS count_rank,
    cume_dist() OVER (ORDER BY score_avg) AS avg_percentile
FROM score_contributors
WHERE contributor IS NOT NULL AND score_count > 0

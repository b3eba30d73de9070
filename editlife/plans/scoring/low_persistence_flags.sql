-- uses: score_contributors
WITH eligible AS (
    SELECT DISTINCT contributor, score_avg, score_count
    FROM score_contributors
    WHERE contributor IS NOT NULL AND score_count >= 5
),
edge AS (
    SELECT score_avg AS threshold
    FROM eligible
    QUALIFY row_number() OVER (ORDER BY score_avg) = (count(*) OVER () + 9) // 10
)
SELECT contributor, score_avg, score_count, threshold
FROM eligible
JOIN edge ON score_avg <= threshold

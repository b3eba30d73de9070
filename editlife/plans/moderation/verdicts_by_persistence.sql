-- uses: score_contributors
WITH banded AS (
    SELECT *, ((rank() OVER (ORDER BY score_avg) - 1) * 10 // count(*) OVER () + 1)::INT AS band
    FROM (
        SELECT DISTINCT contributor, score_avg
        FROM score_contributors
        WHERE contributor IS NOT NULL AND score_count >= 5
    )
),
final AS (
    SELECT contributor, is_bad
    FROM moderator_verdicts
    WHERE is_bad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contributor ORDER BY decided_at DESC, verdict_id DESC) = 1
)
SELECT
    band,
    max(score_avg) AS highest_avg,
    count(*) AS contributors,
    count(is_bad) AS judged,
    count(*) FILTER (is_bad) AS judged_bad,
    avg(is_bad::INT) AS bad_share
FROM banded
LEFT JOIN final USING (contributor)
GROUP BY band

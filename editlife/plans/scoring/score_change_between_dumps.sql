-- uses: clean_edits
WITH totals AS (
    SELECT
        contributor,
        (sum(least(life, 1585766886 - start_epoch)) FILTER (start_epoch <= 1585766886))::BIGINT AS old_sum,
        nullif(count(*) FILTER (start_epoch <= 1585766886), 0) AS old_count,
        sum(life)::BIGINT AS new_sum,
        count(*) AS new_count
    FROM clean_edits
    WHERE contributor IS NOT NULL
    GROUP BY contributor
)
SELECT
    contributor,
    CASE
        WHEN old_count IS NULL THEN 'inserted'
        WHEN old_sum = new_sum AND old_count = new_count THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    old_sum,
    old_count,
    new_sum,
    new_count,
    new_sum / new_count - old_sum / old_count AS avg_change
FROM totals

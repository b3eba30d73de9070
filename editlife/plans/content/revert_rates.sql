-- uses: reverting_edits
WITH judged AS (
    SELECT e.page_id, e.position, e.contributor, r.position IS NOT NULL AS is_undone, r.contributor AS reverter
    FROM clean_edits AS e
    LEFT JOIN reverting_edits AS r ON r.page_id = e.page_id AND e.position > r.restored_position AND e.position < r.position
    QUALIFY row_number() OVER (PARTITION BY e.page_id, e.position ORDER BY r.position) = 1
)
SELECT
    j.contributor,
    count(*) AS edits,
    count(own.position) AS reverts_made,
    count(*) FILTER (reverter = j.contributor) AS self_reverted,
    count(*) FILTER (is_undone AND reverter IS DISTINCT FROM j.contributor) AS reverted,
    reverted / edits AS revert_rate
FROM judged AS j
LEFT JOIN reverting_edits AS own ON own.page_id = j.page_id AND own.position = j.position
WHERE j.contributor IS NOT NULL
GROUP BY j.contributor

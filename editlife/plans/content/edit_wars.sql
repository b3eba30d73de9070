-- uses: reverting_edits
SELECT
    r.page_id,
    least(r.contributor, target.contributor) AS contributor_a,
    greatest(r.contributor, target.contributor) AS contributor_b,
    count(*) FILTER (r.contributor < target.contributor) AS reverts_by_a,
    count(*) FILTER (r.contributor > target.contributor) AS reverts_by_b,
    min(r.start_epoch) AS first_epoch,
    max(r.start_epoch) AS last_epoch
FROM reverting_edits AS r
JOIN clean_edits AS target ON target.page_id = r.page_id AND target.position = r.position - 1
WHERE r.contributor <> target.contributor
GROUP BY ALL
HAVING reverts_by_a >= 2 AND reverts_by_b >= 2

-- uses: reverting_edits
SELECT
    hour(undone.started_at)::INT AS hour,
    count(*) AS reverts,
    quantile_cont(r.start_epoch - undone.start_epoch, 0.5) AS median_seconds,
    quantile_cont(r.start_epoch - undone.start_epoch, 0.9) AS p90_seconds
FROM reverting_edits AS r
JOIN clean_edits AS undone ON undone.page_id = r.page_id AND undone.position = r.restored_position + 1
JOIN clean_edits AS previous ON previous.page_id = r.page_id AND previous.position = r.position - 1
WHERE r.contributor IS DISTINCT FROM previous.contributor
GROUP BY 1

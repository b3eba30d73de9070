-- uses: feed_edit_rows
SELECT e.revision_id, e.page_id, e.contributor, e.start_epoch, v.verdict_id
FROM feed_edit_rows AS e
JOIN moderator_verdicts AS v ON v.contributor = e.contributor AND v.decided_at <= e.edited_at AND v.is_bad IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.revision_id ORDER BY v.decided_at DESC, v.verdict_id DESC) = 1 AND v.is_bad

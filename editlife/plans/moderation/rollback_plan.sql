-- uses: clean_edits, feed_edit_rows
WITH held AS (
    SELECT page_id, revision_id, contributor, start_epoch, text FROM clean_edits
    UNION ALL
    SELECT page_id, revision_id, contributor, start_epoch, text
    FROM feed_edit_rows
    ANTI JOIN clean_edits USING (page_id, revision_id)
    WHERE start_epoch <= 1617235200
),
judged AS (
    SELECT contributor, is_bad
    FROM moderator_verdicts
    WHERE is_bad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contributor ORDER BY decided_at DESC, verdict_id DESC) = 1
),
edits AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY start_epoch DESC, revision_id DESC) - 1 AS later_edits
    FROM held
    LEFT JOIN judged USING (contributor)
),
targets AS (
    SELECT *
    FROM edits
    WHERE text IS NOT NULL AND is_bad IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY later_edits) = 1
)
SELECT
    page_id,
    head.revision_id,
    head.contributor,
    CASE WHEN targets.text IS NULL THEN 'review' WHEN head.text = targets.text THEN 'keep' ELSE 'restore' END AS action,
    targets.revision_id AS restore_revision_id,
    targets.text AS restore_text,
    targets.later_edits AS undone_edits
FROM edits AS head
LEFT JOIN targets USING (page_id)
WHERE head.later_edits = 0 AND head.is_bad

-- uses: stored_revision_rows
SELECT page_id, title, revision_id, parent_id, contributor, is_registered, start_epoch
FROM stored_revision_rows
WHERE ns = 0

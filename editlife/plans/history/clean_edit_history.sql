-- uses: clean_edits
SELECT page_id, revision_id, position, parent_id, contributor, is_registered, start_epoch, life, is_live, text
FROM clean_edits

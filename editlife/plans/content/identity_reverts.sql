-- uses: reverting_edits
SELECT
    r.page_id,
    r.revision_id,
    r.contributor,
    restored.revision_id AS restored_revision_id,
    (r.position - r.restored_position - 1)::INT AS undone_edits,
    r.start_epoch - undone.start_epoch AS seconds_to_revert
FROM reverting_edits AS r
JOIN clean_edits AS restored ON restored.page_id = r.page_id AND restored.position = r.restored_position
JOIN clean_edits AS undone ON undone.page_id = r.page_id AND undone.position = r.restored_position + 1

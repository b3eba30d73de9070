-- uses: export_working_revisions
SELECT
    r.page_id,
    r.revision_id,
    c.revision_id AS child_id,
    r.contributor,
    r.start_epoch,
    c.start_epoch AS end_epoch,
    coalesce(c.start_epoch, 1602528423) - r.start_epoch AS life
FROM export_working_revisions AS r
JOIN export_working_revisions AS c ON c.page_id = r.page_id AND c.parent_id = r.revision_id

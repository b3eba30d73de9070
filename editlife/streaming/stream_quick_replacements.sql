-- uses: feed_edit_rows
SELECT
    c.revision_id AS child_id,
    r.page_id,
    r.revision_id,
    r.contributor,
    c.contributor AS child_contributor,
    c.start_epoch - r.start_epoch AS life
FROM feed_edit_rows AS r
JOIN feed_edit_rows AS c ON c.page_id = r.page_id AND c.parent_id = r.revision_id
WHERE c.start_epoch - r.start_epoch BETWEEN 0 AND 3599 AND c.contributor <> r.contributor

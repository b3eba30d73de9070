-- uses: feed_edit_rows
SELECT
    r.revision_id,
    r.page_id,
    r.contributor,
    p.revision_id AS undone_id,
    p.contributor AS undone_contributor,
    r.start_epoch - p.start_epoch AS seconds_to_revert
FROM feed_edit_rows AS r
JOIN feed_edit_rows AS p ON p.page_id = r.page_id AND p.revision_id = r.parent_id
JOIN feed_edit_rows AS g ON g.page_id = p.page_id AND g.revision_id = p.parent_id
WHERE r.text = g.text AND r.text <> p.text

-- uses: clean_edits
SELECT e.*, c.revision_id AS child_id, coalesce(c.start_epoch, 1602528423) - e.start_epoch AS linked_life
FROM clean_edits AS e
LEFT JOIN clean_edits AS c ON c.page_id = e.page_id AND c.parent_id = e.revision_id AND c.revision_id <> e.revision_id
QUALIFY row_number() OVER (PARTITION BY e.page_id, e.revision_id ORDER BY c.position) = 1

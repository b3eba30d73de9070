-- uses: clean_edits
WITH RECURSIVE links AS MATERIALIZED (
    SELECT page_id, revision_id, parent_id FROM clean_edits
),
traced(page_id, revision_id, root_id, depth, status) AS (
    SELECT e.page_id, e.revision_id, e.revision_id, 0::BIGINT, if(e.parent_id IS NULL, 'rooted', 'orphaned')
    FROM links AS e
    ANTI JOIN links AS p ON p.page_id = e.page_id AND p.revision_id = e.parent_id
    UNION ALL
    SELECT c.page_id, c.revision_id, t.root_id, t.depth + 1, t.status
    FROM traced AS t
    JOIN links AS c ON c.page_id = t.page_id AND c.parent_id = t.revision_id
)
SELECT page_id, revision_id, root_id, depth, coalesce(status, 'cyclic') AS status
FROM links
LEFT JOIN traced USING (page_id, revision_id)

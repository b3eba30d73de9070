-- uses: first_children
SELECT
    page_id,
    revision_id,
    next_revision_id AS next_by_time,
    child_id AS next_by_parent,
    life AS life_by_time,
    linked_life AS life_by_parent
FROM first_children
WHERE next_revision_id IS DISTINCT FROM child_id

-- uses: stored_revision_rows
WITH checked AS (
    SELECT
        *,
        parent_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM stored_revision_rows AS p
            WHERE p.page_id IS NOT DISTINCT FROM r.page_id AND p.revision_id = r.parent_id
        ) AS is_orphan,
        EXISTS (
            SELECT 1 FROM stored_revision_rows AS p
            WHERE p.page_id IS NOT DISTINCT FROM r.page_id AND p.revision_id = r.parent_id AND p.saved_at > r.saved_at
        ) AS is_backdated,
        count(DISTINCT revision_id) OVER (PARTITION BY page_id, parent_id) >= 2 AS has_sibling
    FROM stored_revision_rows AS r
),
stored AS (
    SELECT id AS page_id, count(*) AS page_rows, coalesce(sum(len(revision)), 0)::BIGINT AS revisions
    FROM page_histories
    GROUP BY id
)
SELECT
    s.page_id,
    page_rows,
    revisions,
    count(revision_id) - count(DISTINCT revision_id) AS repeats,
    count(DISTINCT revision_id) FILTER (saved_at IS NULL) AS undated,
    count(DISTINCT revision_id) FILTER (start_epoch > 1602528423) AS after_dump,
    count(DISTINCT revision_id) FILTER (is_orphan) AS orphans,
    count(DISTINCT revision_id) FILTER (is_backdated) AS backdated,
    count(DISTINCT parent_id) FILTER (has_sibling) AS forks
FROM stored AS s
LEFT JOIN checked AS c ON c.page_id IS NOT DISTINCT FROM s.page_id
GROUP BY s.page_id, page_rows, revisions

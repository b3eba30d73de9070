-- uses: stored_revision_rows
WITH headers AS (
    SELECT id AS page_id, ns, title
    FROM page_histories
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY list_max(list_transform(revision, lambda r: r.id)) DESC NULLS LAST, ns NULLS LAST, title NULLS LAST
    ) = 1
),
kept AS (
    SELECT * EXCLUDE (ns, title)
    FROM stored_revision_rows
    WHERE revision_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY page_id, revision_id
        ORDER BY saved_at NULLS LAST, username NULLS LAST, ip NULLS LAST, parent_id NULLS LAST, text NULLS LAST
    ) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY saved_at NULLS FIRST, revision_id) AS position
    FROM kept
)
SELECT page_id, revision_id, ns, title, position, parent_id, start_epoch, username, ip, text
FROM headers
LEFT JOIN placed USING (page_id)

-- uses: stored_revision_rows
SELECT *, coalesce(end_epoch, 1602528423) - start_epoch AS life
FROM (
    SELECT *, lead(start_epoch) OVER (
        PARTITION BY ns, page_id
        ORDER BY start_epoch NULLS FIRST, revision_id NULLS FIRST, contributor NULLS FIRST, is_registered
    ) AS end_epoch
    FROM stored_revision_rows
    WHERE ns IS NOT NULL
)

-- uses: stored_revision_rows
WITH kept AS (
    SELECT page_id, revision_id, parent_id, contributor, is_registered, start_epoch, text
    FROM stored_revision_rows
    WHERE ns = 0 AND page_id IS NOT NULL AND revision_id IS NOT NULL AND start_epoch <= 1602528423
    QUALIFY row_number() OVER (
        PARTITION BY page_id, revision_id
        ORDER BY start_epoch, contributor NULLS LAST, is_registered, parent_id NULLS LAST, text NULLS LAST
    ) = 1
),
placed AS (
    SELECT
        *,
        row_number() OVER history AS position,
        lead(start_epoch, 1, 1602528423) OVER history - start_epoch AS life,
        lead(revision_id) OVER history AS next_revision_id,
        lead(contributor) OVER history AS next_contributor
    FROM kept
    WINDOW history AS (PARTITION BY page_id ORDER BY start_epoch, revision_id)
)
SELECT
    *,
    make_timestamp(start_epoch * 1000000) AS started_at,
    next_revision_id IS NULL AS is_live,
    next_revision_id IS NOT NULL AND life < 3600 AND next_contributor IS DISTINCT FROM contributor AS is_short
FROM placed

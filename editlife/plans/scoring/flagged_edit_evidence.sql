-- uses: clean_edits, low_persistence_flags
SELECT
    contributor,
    (row_number() OVER (PARTITION BY contributor ORDER BY life, page_id, revision_id))::INT AS place,
    page_id,
    revision_id,
    start_epoch,
    life,
    next_revision_id,
    next_contributor
FROM clean_edits
WHERE NOT is_live
    AND next_contributor IS DISTINCT FROM contributor
    AND contributor IN (SELECT contributor FROM low_persistence_flags)
QUALIFY place <= 5

-- uses: clean_edits
WITH sized AS (
    SELECT *, length(text) AS new_chars, lag(length(text)) OVER (PARTITION BY page_id ORDER BY position) AS old_chars
    FROM clean_edits
    WHERE text IS NOT NULL
)
SELECT
    e.page_id,
    e.revision_id,
    e.contributor,
    e.old_chars,
    e.new_chars,
    later.revision_id AS repair_revision_id,
    coalesce(later.start_epoch, 1602528423) - e.start_epoch AS damage_seconds
FROM (SELECT * FROM sized WHERE old_chars >= 50 AND new_chars * 5 <= old_chars) AS e
LEFT JOIN sized AS later ON later.page_id = e.page_id AND later.position > e.position AND later.new_chars * 2 >= e.old_chars
QUALIFY row_number() OVER (PARTITION BY e.page_id, e.revision_id ORDER BY later.position) = 1

-- uses: feed_edit_rows
SELECT page_id, revision_id, title, contributor, start_epoch, text
FROM feed_edit_rows
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY start_epoch DESC, revision_id DESC) = 1

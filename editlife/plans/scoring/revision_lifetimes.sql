-- uses: namespace_lives
SELECT page_id, revision_id, contributor, is_registered, start_epoch, end_epoch, life
FROM namespace_lives
WHERE ns = 0

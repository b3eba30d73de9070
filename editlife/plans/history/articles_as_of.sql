-- uses: new_years
SELECT year, page_id, revision_id, contributor, instant - start_epoch AS age_seconds, text
FROM clean_edits
JOIN new_years ON start_epoch <= instant
QUALIFY row_number() OVER (PARTITION BY year, page_id ORDER BY position DESC) = 1

-- uses: edit_bursts
SELECT *
FROM edit_bursts
WHERE peak_edits >= 5
QUALIFY row_number() OVER (PARTITION BY contributor ORDER BY peak_edits DESC, peak_start) = 1

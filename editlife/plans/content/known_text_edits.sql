-- uses: clean_edits
SELECT
    *,
    row_number() OVER (PARTITION BY page_id ORDER BY position) AS text_no,
    position = max(position) OVER (PARTITION BY page_id) AS is_current,
    regexp_extract_all(text, '[^ \t\n\r]+') AS word_list
FROM clean_edits
WHERE text IS NOT NULL

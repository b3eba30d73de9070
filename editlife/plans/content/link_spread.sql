-- uses: known_text_edits
WITH stretches AS (
    SELECT page_id, text_no, unnest(parts[:-2]) AS before_mark, unnest(parts[2:]) AS after_mark
    FROM (SELECT page_id, text_no, string_split(text, '://') AS parts FROM known_text_edits)
),
linked AS (
    SELECT DISTINCT page_id, text_no, lower(regexp_extract(after_mark, '^[A-Za-z0-9.-]*')) AS host
    FROM stretches
    WHERE regexp_matches(before_mark, '[hH][tT][tT][pP][sS]?$') AND host <> ''
)
SELECT
    host,
    count(*) AS additions,
    count(*) FILTER (is_short) AS short_additions,
    count(DISTINCT page_id) AS pages,
    count(DISTINCT contributor) AS contributors
FROM (SELECT * FROM linked EXCEPT SELECT page_id, text_no + 1, host FROM linked)
JOIN known_text_edits USING (page_id, text_no)
GROUP BY host
HAVING pages >= 3

-- uses: page_lines
WITH opened AS (
    SELECT
        file_name,
        bool_or(line = '  </page>') AS closed,
        count(*) FILTER (line = '  <page>') - 1 AS nested,
        count(*) FILTER (line = '    <revision>') AS revision_lines,
        sum(strlen(line) + 1) AS size
    FROM page_lines
    GROUP BY file_name, page_no
),
files AS (
    SELECT file_name, count(*) AS line_count, arg_max(line, line_no) AS last_line
    FROM dump_lines
    GROUP BY file_name
)
SELECT
    file_name,
    line_count,
    count(closed) AS pages,
    count(*) FILTER (closed) AS closed_pages,
    coalesce(sum(nested), 0)::BIGINT AS nested_openings,
    coalesce(sum(revision_lines), 0)::BIGINT AS revisions,
    max(size)::BIGINT AS largest_page_bytes,
    last_line = '</mediawiki>' AND coalesce(bool_and(closed), true) AS ends_properly
FROM files
LEFT JOIN opened USING (file_name)
GROUP BY file_name, line_count, last_line

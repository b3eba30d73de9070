WITH stretches AS (
    SELECT *, count(*) FILTER (line = '  </page>') OVER (
        PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS closings_before
    FROM dump_lines
),
inside AS (
    SELECT *
    FROM stretches
    QUALIFY line_no >= min(line_no) FILTER (line = '  <page>') OVER (PARTITION BY file_name, closings_before)
)
SELECT file_name, line_no, line, dense_rank() OVER (PARTITION BY file_name ORDER BY closings_before) AS page_no
FROM inside

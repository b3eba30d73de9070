-- uses: split_dump_into_pages
WITH pages AS (
    SELECT
        file_name,
        try_cast(regexp_extract(file_name, 'p([0-9]+)p([0-9]+)(\.\w+)*$', 1) AS BIGINT) AS first_id,
        try_cast(regexp_extract(file_name, 'p([0-9]+)p([0-9]+)(\.\w+)*$', 2) AS BIGINT) AS last_id,
        regexp_extract(split_part(page_xml, '<revision>', 1), '(?s)<id>(.*?)</id>', 1) AS written_id,
        if(regexp_full_match(written_id, '\s*[+-]?[0-9]+\s*'), try_cast(written_id AS BIGINT), NULL) AS page_id
    FROM split_dump_into_pages
)
SELECT
    file_name,
    first_id,
    last_id,
    count(DISTINCT page_id) AS page_ids,
    count(DISTINCT page_id) FILTER (page_id NOT BETWEEN first_id AND last_id) AS out_of_range,
    count(DISTINCT page_id) FILTER (
        page_id IN (SELECT page_id FROM pages GROUP BY page_id HAVING count(DISTINCT file_name) > 1)
    ) AS also_elsewhere,
    count(*) - count(page_id) AS pages_without_id
FROM pages
GROUP BY file_name, first_id, last_id

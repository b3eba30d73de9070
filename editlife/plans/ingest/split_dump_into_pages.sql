-- uses: page_lines
SELECT
    printf('%s_%06d', file_name, page_no) AS page_file,
    file_name,
    '<mediawiki>' || chr(10)
        || string_agg(line || chr(10), '' ORDER BY line_no)
        || if(bool_or(line = '  </page>'), '</mediawiki>' || chr(10), '') AS page_xml,
    bool_or(line = '  </page>') AS complete
FROM page_lines
GROUP BY file_name, page_no

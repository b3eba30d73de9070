-- uses: clean_edits
SELECT
    CASE
        WHEN regexp_full_match(contributor, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
            THEN array_to_string(string_split(contributor, '.')[1:3], '.') || '.0/24'
        WHEN regexp_full_match(contributor, '[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){7}')
            THEN lower(array_to_string(string_split(contributor, ':')[1:4], ':')) || '::/64'
        ELSE 'other'
    END AS ip_range,
    count(DISTINCT contributor) AS addresses,
    count(DISTINCT page_id) AS pages,
    sum(life)::BIGINT AS score_sum,
    avg(life) AS score_avg,
    count(*) AS score_count
FROM clean_edits
WHERE NOT is_registered AND contributor IS NOT NULL
GROUP BY ip_range

-- uses: clean_edits
SELECT year::INT AS year, epoch(make_date(year::INT, 1, 1))::BIGINT AS instant
FROM (SELECT unnest(range(year(min(started_at)), 2021)) AS year FROM clean_edits)

-- uses: clean_edits
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY contributor) AS size
    FROM (SELECT DISTINCT contributor, page_id FROM clean_edits WHERE contributor IS NOT NULL)
    QUALIFY size >= 5
)
SELECT
    a.contributor AS contributor_a,
    b.contributor AS contributor_b,
    count(*) AS shared_pages,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a
JOIN members AS b ON b.page_id = a.page_id AND a.contributor < b.contributor
GROUP BY a.contributor, b.contributor, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))

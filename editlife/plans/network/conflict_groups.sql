-- uses: replacement_graph
WITH RECURSIVE rivalry AS (
    SELECT a.replaced AS contributor, a.replacer AS rival
    FROM replacement_graph AS a
    JOIN replacement_graph AS b ON b.replaced = a.replacer AND b.replacer = a.replaced
    WHERE a.quick_replacements >= 2 AND b.quick_replacements >= 2
),
connected(contributor, member) AS (
    SELECT contributor, contributor FROM rivalry
    UNION
    SELECT c.contributor, r.rival FROM connected AS c JOIN rivalry AS r ON r.contributor = c.member
)
SELECT contributor, rivals, min(member) AS group_name, count(*) AS group_size
FROM connected
JOIN (SELECT contributor, count(*) AS rivals FROM rivalry GROUP BY contributor) USING (contributor)
GROUP BY contributor, rivals

-- uses: clean_edits
WITH held AS (
    SELECT page_id, contributor, sum(life)::BIGINT AS held_seconds, sum(sum(life)) OVER (PARTITION BY page_id) AS total
    FROM clean_edits
    GROUP BY page_id, contributor
)
SELECT
    page_id,
    (row_number() OVER (PARTITION BY page_id ORDER BY held_seconds DESC, contributor))::INT AS place,
    contributor,
    held_seconds,
    held_seconds / nullif(total, 0) AS share
FROM held
WHERE contributor IS NOT NULL
QUALIFY place <= 3

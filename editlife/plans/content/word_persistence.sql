-- uses: known_text_edits
WITH owned AS (
    SELECT first(contributor ORDER BY position) AS contributor, sum(life) AS seconds, bool_or(is_current) AS survives
    FROM (SELECT page_id, position, contributor, life, is_current, unnest(list_distinct(word_list)) AS word FROM known_text_edits)
    GROUP BY page_id, word
)
SELECT contributor, count(*) AS words_introduced, sum(seconds)::BIGINT AS word_seconds, count(*) FILTER (survives) AS words_surviving
FROM owned
WHERE contributor IS NOT NULL
GROUP BY contributor

-- uses: known_text_edits
WITH tokens AS (
    SELECT page_id, text_no, unnest(word_list) AS word FROM known_text_edits
),
differences AS (
    SELECT page_id, text_no, sum(step) AS more
    FROM (SELECT *, 1 AS step FROM tokens UNION ALL SELECT page_id, text_no + 1, word, -1 FROM tokens)
    GROUP BY page_id, text_no, word
)
SELECT
    page_id,
    revision_id,
    contributor,
    len(word_list) AS words,
    coalesce(sum(more) FILTER (more > 0), 0)::BIGINT AS words_added,
    coalesce(-sum(more) FILTER (more < 0), 0)::BIGINT AS words_removed
FROM known_text_edits
LEFT JOIN differences USING (page_id, text_no)
GROUP BY page_id, revision_id, contributor, words

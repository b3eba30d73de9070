-- uses: clean_edits
SELECT
    page_id,
    count(*) AS edits,
    count(*) FILTER (NOT is_registered) AS anonymous_edits,
    count(*) FILTER (is_short) AS short_edits,
    count(DISTINCT contributor) AS contributors,
    median(life::DOUBLE) FILTER (NOT is_live) AS median_life,
    max(life) FILTER (is_live) AS current_age
FROM clean_edits
GROUP BY page_id

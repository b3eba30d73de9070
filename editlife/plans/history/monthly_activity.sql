-- uses: clean_edits
SELECT
    strftime(started_at, '%Y-%m') AS month,
    editor_group,
    count(*) AS edits,
    count(*) FILTER (is_short) AS short_edits,
    count(DISTINCT contributor) AS contributors,
    count(DISTINCT page_id) AS pages,
    avg(life) AS mean_life
FROM (SELECT *, unnest([if(is_registered, 'registered', 'anonymous'), 'all']) AS editor_group FROM clean_edits)
GROUP BY ALL

-- uses: export_working_revisions
SELECT
    (SELECT count(*) FROM page_histories) AS page_rows,
    (SELECT count(*) FROM page_histories WHERE ns = 0) AS article_rows,
    (SELECT count(*) FROM page_histories WHERE ns = 0 AND coalesce(len(revision), 0) = 0) AS empty_articles,
    count(*) AS revisions,
    count(start_epoch) AS scored_revisions,
    count(DISTINCT contributor) AS contributors,
    (SELECT count(*) FROM (SELECT DISTINCT contributor, is_registered FROM export_working_revisions)) AS score_rows
FROM export_working_revisions

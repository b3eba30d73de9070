SELECT
    make_timestamp(epoch_us(edited_at))::DATE AS edit_day,
    count(*) AS revisions,
    count(DISTINCT page_id) AS pages,
    count(*) FILTER (delay > 3600) AS late_revisions,
    max(delay) AS max_delay
FROM (
    SELECT DISTINCT
        revision_id,
        page_id,
        edited_at,
        (floor(epoch_us(published_at) / 1e6) - floor(epoch_us(edited_at) / 1e6))::BIGINT AS delay
    FROM revision_feed
)
GROUP BY edit_day

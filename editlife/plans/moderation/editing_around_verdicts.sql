-- uses: feed_edit_rows
WITH judged AS (
    SELECT contributor, verdict_id, floor(epoch_us(decided_at) / 1e6)::BIGINT AS decided_epoch
    FROM moderator_verdicts
    WHERE is_bad
    QUALIFY row_number() OVER (PARTITION BY contributor ORDER BY decided_at, verdict_id) = 1
)
SELECT
    contributor,
    verdict_id,
    decided_epoch,
    count(*) FILTER (start_epoch >= decided_epoch - 14 * 86400 AND start_epoch < decided_epoch) AS edits_before,
    count(*) FILTER (start_epoch >= decided_epoch AND start_epoch < decided_epoch + 14 * 86400) AS edits_after
FROM judged
LEFT JOIN feed_edit_rows USING (contributor)
WHERE decided_epoch + 14 * 86400 <= 1617235200
GROUP BY ALL

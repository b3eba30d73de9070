-- uses: reverting_edits
WITH counted AS (
    SELECT r.page_id, r.contributor, r.position, r.start_epoch
    FROM reverting_edits AS r
    JOIN clean_edits AS undone ON undone.page_id = r.page_id AND undone.position = r.position - 1
    WHERE r.contributor IS NOT NULL AND r.contributor IS DISTINCT FROM undone.contributor
),
excess AS (
    SELECT page_id, contributor, this.position, this.start_epoch, count(*) AS in_a_day
    FROM counted AS this
    JOIN counted AS earlier USING (page_id, contributor)
    WHERE earlier.position <= this.position AND this.start_epoch - earlier.start_epoch < 86400
    GROUP BY ALL
    HAVING in_a_day > 3
)
SELECT
    page_id,
    contributor,
    count(*) AS excess_reverts,
    max(in_a_day) AS peak_reverts,
    min(start_epoch) AS first_epoch,
    max(start_epoch) AS last_epoch
FROM excess
GROUP BY ALL

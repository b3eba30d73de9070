-- uses: clean_edits
WITH islands AS (
    SELECT *, position - row_number() OVER (PARTITION BY page_id, contributor ORDER BY position) AS island
    FROM clean_edits
    WHERE contributor IS NOT NULL
),
runs AS (
    SELECT contributor, count(*) AS run_edits, sum(life) AS run_life
    FROM islands
    GROUP BY page_id, contributor, island
)
SELECT
    contributor,
    sum(run_edits)::BIGINT AS edits,
    count(*) AS runs,
    sum(run_life)::BIGINT AS score_sum,
    avg(run_life) AS score_avg,
    max(run_edits) AS longest_run
FROM runs
GROUP BY contributor

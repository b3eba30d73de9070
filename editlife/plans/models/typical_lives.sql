-- uses: clean_edits
WITH records AS (
    SELECT contributor, count(*) AS edits, avg(ln(1 + life)) AS own, var_pop(ln(1 + life)) * count(*) AS squares
    FROM clean_edits
    WHERE contributor IS NOT NULL AND NOT is_live
    GROUP BY contributor
),
pooled AS (
    SELECT
        *,
        avg(own) OVER () AS common,
        coalesce(sum(squares) OVER () / nullif(sum(edits - 1) OVER (), 0), 0) AS noise,
        var_pop(own) OVER () AS observed,
        avg(1 / edits) OVER () AS mean_inverse
    FROM records
),
drawn AS (
    SELECT
        *,
        greatest(observed - noise * mean_inverse, 0) AS signal,
        coalesce(signal / nullif(signal + noise / edits, 0), 1) AS trust,
        common + trust * (own - common) AS estimate,
        1.96 * sqrt(trust * noise / edits) AS margin
    FROM pooled
)
SELECT
    contributor,
    edits,
    greatest(exp(estimate) - 1, 0) AS typical_life,
    greatest(exp(estimate - margin) - 1, 0) AS low,
    greatest(exp(estimate + margin) - 1, 0) AS high
FROM drawn

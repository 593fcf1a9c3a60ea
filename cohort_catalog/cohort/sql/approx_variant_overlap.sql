WITH known AS (SELECT DISTINCT variant_id FROM done SEMI JOIN raw_variant USING (variant_id)),
shared AS (
    SELECT a.variant_id AS low, b.variant_id AS high, count(*) AS n FROM done a JOIN done b USING (ll_nr) GROUP BY ALL
)
SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, coalesce(n, 0) AS approx_both
FROM known a JOIN known b ON a.variant_id < b.variant_id
LEFT JOIN shared ON low = a.variant_id AND high = b.variant_id

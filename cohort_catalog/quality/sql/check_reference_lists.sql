SELECT 'variable' AS entity, 'variants' AS attribute, variant_id AS value, count(*) AS n_rows
FROM raw_variable JOIN links USING (variable_id) ANTI JOIN raw_variant USING (variant_id)
GROUP BY variant_id

SELECT entity, attribute, value, count(*) AS n_rows
FROM (
    SELECT 'variable' AS entity, 'subvariable_of' AS attribute, v.subvariable_of AS value
    FROM raw_variable v ANTI JOIN raw_variable p ON p.variable_id = v.subvariable_of
    UNION ALL SELECT 'variable_enum', 'variable', variable_id
    FROM raw_enumeration ANTI JOIN raw_variable USING (variable_id)
    UNION ALL SELECT 'who_when', 'variant_id', variant_id FROM facts ANTI JOIN raw_variant USING (variant_id)
)
WHERE value IS NOT NULL GROUP BY ALL

SELECT entity, 'id' AS attribute, value, count(*) AS n_rows
FROM (
    SELECT 'age_group' AS entity, agegroup_id AS value FROM raw_agegroup
    UNION ALL SELECT 'gender_group', gender_id FROM raw_gender
    UNION ALL SELECT 'assessment', assessment_id FROM raw_assessment
    UNION ALL SELECT 'variant', variant_id FROM raw_variant
    UNION ALL SELECT 'variable', variable_id FROM raw_variable
)
WHERE value IS NOT NULL GROUP BY entity, value HAVING count(*) > 1

SELECT entity, attribute, value, count(*) AS n_rows
FROM (
    SELECT 'who' AS entity, 'gender_group' AS attribute, gender AS value
    FROM raw_who ANTI JOIN raw_gender ON gender_id = gender
    UNION ALL SELECT 'who', 'age_group_at_1a', age_group_at1a
    FROM raw_who ANTI JOIN raw_agegroup ON agegroup_id = age_group_at1a
    UNION ALL SELECT 'who', 'age_group_at_2a', age_group_at2a
    FROM raw_who ANTI JOIN raw_agegroup ON agegroup_id = age_group_at2a
    UNION ALL SELECT 'who', 'age_group_at_3a', age_group_at3a
    FROM raw_who ANTI JOIN raw_agegroup ON agegroup_id = age_group_at3a
    UNION ALL SELECT 'variant', 'assessment_id', assessment_id
    FROM raw_variant ANTI JOIN raw_assessment USING (assessment_id)
)
WHERE value IS NOT NULL GROUP BY ALL

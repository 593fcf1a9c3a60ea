WITH searched(entity, row_pos, label, texts) AS (
    SELECT 'variable', row_pos, variable_name, [variable_id::VARCHAR, variable_name, label] FROM raw_variable
    UNION ALL SELECT 'variable_enum', row_pos, enumeration_en, [enumeration_en] FROM raw_enumeration
    UNION ALL SELECT 'assessment', row_pos, name, [assessment_id::VARCHAR, name] FROM raw_assessment
    UNION ALL SELECT 'age_group', row_pos, label, [agegroup_id::VARCHAR, label] FROM raw_agegroup
    UNION ALL SELECT 'gender_group', row_pos, lower(label), [gender_id::VARCHAR, label] FROM raw_gender
    UNION ALL SELECT 'variant', row_pos, variant_id::VARCHAR, [variant_id::VARCHAR] FROM raw_variant
)
SELECT DISTINCT term, entity, row_pos, label
FROM (SELECT *, unnest(texts) AS text FROM searched)
JOIN (VALUES ('sleep'), ('café'), ('12'), ('_q1')) AS terms(term) ON contains(lower(text), term)

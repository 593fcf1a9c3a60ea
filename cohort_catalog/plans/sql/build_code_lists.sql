SELECT 'age_group' AS entity, agegroup_id AS id, label AS name FROM raw_agegroup
UNION ALL SELECT 'gender_group', gender_id, lower(label) FROM raw_gender
UNION ALL SELECT 'assessment', assessment_id, name FROM raw_assessment

SELECT 'age_group' AS entity, count(*) AS n_rows FROM raw_agegroup
UNION ALL SELECT 'gender_group', count(*) FROM raw_gender
UNION ALL SELECT 'assessment', count(*) FROM raw_assessment
UNION ALL SELECT 'section', count(*) FROM sections
UNION ALL SELECT 'sub_section', count(*) FROM subsections
UNION ALL SELECT 'tree', count(*) FROM paths
UNION ALL SELECT 'subsection_variable', count(*) FROM bridge
UNION ALL SELECT 'variable_enum', count(*) FROM raw_enumeration
UNION ALL SELECT 'variant', count(*) FROM raw_variant
UNION ALL SELECT 'variable', count(*) FROM raw_variable
UNION ALL SELECT 'who', count(*) FROM raw_who
UNION ALL SELECT 'who_when', count(*) FROM facts

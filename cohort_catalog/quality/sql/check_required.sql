WITH lacking(entity, attribute, n_rows) AS (
    SELECT 'age_group', unnest(['id', 'name']), count(*) - unnest([count(agegroup_id), count(nullif(label, ''))])
    FROM raw_agegroup
    UNION ALL
    SELECT 'gender_group', unnest(['id', 'name']), count(*) - unnest([count(gender_id), count(nullif(label, ''))])
    FROM raw_gender
    UNION ALL
    SELECT 'assessment', unnest(['id', 'name']), count(*) - unnest([count(assessment_id), count(nullif(name, ''))])
    FROM raw_assessment
    UNION ALL
    SELECT 'variable', unnest(['id', 'name']), count(*) - unnest([count(variable_id), count(nullif(variable_name, ''))])
    FROM raw_variable
    UNION ALL
    SELECT 'variant', 'id', count(*) - count(variant_id) FROM raw_variant
    UNION ALL
    SELECT 'variable_enum', 'variable', count(*) - count(variable_id) FROM raw_enumeration
    UNION ALL
    SELECT 'who',
           unnest(['gender_group', 'year_of_birth', 'subcohortgwas_group', 'subcohortugli_group',
                   'subcohortdeep_group', 'subcohortdag3_group']),
           count(*) - unnest([count(gender), count(date_of_birth), count(subcohortgwas), count(subcohortugli),
                              count(subcohortdeep), count(subcohortdag3)])
    FROM raw_who
    UNION ALL
    SELECT 'who_when', 'variant_id', count(*) - count(variant_id) FROM facts
)
SELECT * FROM lacking WHERE n_rows > 0

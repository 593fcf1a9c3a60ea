WITH filled(entity, names, n_rows, n_filled) AS (
    SELECT 'age_group', 'id name', count(*), [count(agegroup_id), count(nullif(label, ''))] FROM raw_agegroup
    UNION ALL SELECT 'gender_group', 'id name', count(*), [count(gender_id), count(nullif(label, ''))] FROM raw_gender
    UNION ALL SELECT 'assessment', 'id name', count(*), [count(assessment_id), count(nullif(name, ''))]
    FROM raw_assessment
    UNION ALL SELECT 'section', 'id name', count(*), [count(*), count(nullif(name, ''))] FROM sections
    UNION ALL SELECT 'sub_section', 'id name wiki', count(*),
                     [count(*), count(nullif(name, '')), count(nullif(wiki, ''))]
    FROM subsections
    UNION ALL SELECT 'tree', 'id section_id subsection_id', count(*), [count(*), count(*), count(*)] FROM paths
    UNION ALL SELECT 'subsection_variable', 'id subsection_id variable_id', count(*), [count(*), count(*), count(*)]
    FROM bridge
    UNION ALL SELECT 'variable_enum', 'variable code label_nl label_en', count(*),
                     [count(variable_id), count(enumeration_code),
                      count(nullif(enumeration_nl, '')), count(nullif(enumeration_en, ''))]
    FROM raw_enumeration
    UNION ALL SELECT 'variant', 'id name assessment_id', count(*),
                     [count(variant_id), count(nullif(name, '')), count(assessment_id)]
    FROM raw_variant
    UNION ALL SELECT 'variable', 'id name label variants definition_en definition_nl subvariable_of subsections',
                     count(*),
                     [count(variable_id), count(nullif(variable_name, '')), count(nullif(label, '')), count(variants),
                      count(nullif(definition_en, '')), count(nullif(definition_nl, '')), count(subvariable_of),
                      count(nullif(subsections, ''))]
    FROM variable_rows
    UNION ALL SELECT 'who', 'll_nr gender_group age_group_at_1a age_group_at_2a age_group_at_3a year_of_birth '
                         || 'subcohortgwas_group subcohortugli_group subcohortdeep_group subcohortdag3_group',
                     count(*),
                     [count(*), count(gender), count(age_group_at1a), count(age_group_at2a), count(age_group_at3a),
                      count(date_of_birth), count(subcohortgwas), count(subcohortugli), count(subcohortdeep),
                      count(subcohortdag3)]
    FROM raw_who
    UNION ALL SELECT 'who_when', 'id ll_nr variant_id', count(*), [count(*), count(*), count(variant_id)] FROM facts
)
SELECT entity, unnest(string_split(names, ' ')) AS attribute, unnest(range(len(n_filled)))::INT AS ordinal,
       n_rows, n_rows - unnest(n_filled) AS n_empty
FROM filled

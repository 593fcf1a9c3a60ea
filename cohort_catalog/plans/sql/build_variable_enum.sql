SELECT variable_id AS variable, enumeration_code AS code,
       coalesce(enumeration_nl, '') AS label_nl, coalesce(enumeration_en, '') AS label_en
FROM raw_enumeration

SELECT v.variable_id AS id, v.variable_name AS name,
       coalesce((SELECT list({code: enumeration_code,
                              label_en: coalesce(enumeration_en, ''),
                              label_nl: coalesce(enumeration_nl, '')} ORDER BY enumeration_code NULLS LAST, e.row_pos)
                 FROM raw_enumeration e WHERE e.variable_id = v.variable_id), []) AS options
FROM first_variables v

SELECT 'variable' AS entity, v.row_pos, 'subvariable_of' AS attribute, v.subvariable_of AS value,
       p.variable_name AS label
FROM raw_variable v LEFT JOIN first_variables p ON p.variable_id = v.subvariable_of WHERE v.subvariable_of IS NOT NULL
UNION ALL
SELECT 'variable_enum', e.row_pos, 'variable', variable_id, variable_name
FROM raw_enumeration e LEFT JOIN first_variables USING (variable_id) WHERE variable_id IS NOT NULL
UNION ALL
SELECT 'variant', row_pos, 'assessment_id', assessment_id,
       (SELECT first(a.name ORDER BY a.row_pos) FROM raw_assessment a WHERE a.assessment_id = t.assessment_id)
FROM raw_variant t WHERE assessment_id IS NOT NULL

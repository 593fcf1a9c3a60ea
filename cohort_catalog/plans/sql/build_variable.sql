SELECT variable_id AS id, variable_name AS name, label, variants, definition_en, definition_nl, subvariable_of,
       subsections
FROM variable_rows

SELECT row_pos AS id, nullif(variable_name, '') AS name, nullif(label, '') AS label,
       nullif(definition_en, '') AS definition_en, nullif(definition_nl, '') AS definition_nl, subvariable_of
FROM raw_variable

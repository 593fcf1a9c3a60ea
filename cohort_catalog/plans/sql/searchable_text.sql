SELECT row_pos, lower(variable_name) AS name, lower(label) AS label FROM raw_variable

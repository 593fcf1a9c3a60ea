SELECT row_pos, variable_id, variants FROM variable_rows

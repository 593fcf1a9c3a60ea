SELECT row_pos, variable_id, subsections FROM variable_rows

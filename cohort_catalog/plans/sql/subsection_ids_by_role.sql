SELECT row_pos, variable_id, subsection_id, alt_subsection_id FROM variable_rows

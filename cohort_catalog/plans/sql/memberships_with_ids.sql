SELECT subsection_name, variable_id, subsection_id FROM bridge

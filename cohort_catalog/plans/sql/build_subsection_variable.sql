SELECT id, subsection_id, variable_id FROM bridge

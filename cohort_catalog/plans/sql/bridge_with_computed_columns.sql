SELECT id, subsection_id, variable_id, subsection_id::VARCHAR AS subsection_agg FROM bridge

SELECT variable_id AS source_variable_id, try_cast(subsection_id AS INT) AS subsection_id,
       try_cast(variable_id AS INT) AS variable_id
FROM bridge

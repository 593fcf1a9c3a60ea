SELECT p.variable_id AS id, p.variable_name AS name,
       coalesce((SELECT list({id: c.variable_id, name: c.variable_name} ORDER BY c.variable_id)
                 FROM first_variables c WHERE c.subvariable_of = p.variable_id), []) AS subvariables
FROM first_variables p

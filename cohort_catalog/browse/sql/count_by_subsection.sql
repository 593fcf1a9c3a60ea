SELECT subsection_id::VARCHAR AS subsection_agg, subsection_name AS name, count(*) AS n_variables,
       count(*) FILTER (variable_id IN (
           SELECT variable_id FROM links JOIN named_variants n USING (variant_id) WHERE n.name = '2A'
       )) AS n_matching
FROM bridge GROUP BY subsection_id, subsection_name

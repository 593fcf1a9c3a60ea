SELECT b.id, b.subsection_id, b.subsection_id::VARCHAR AS subsection_agg, b.subsection_name, b.variable_id,
       v.variable_name, v.label, p.variable_name AS parent_name,
       coalesce((SELECT list(c.variable_id ORDER BY c.variable_id)
                 FROM first_variables c WHERE c.subvariable_of = b.variable_id), []) AS subvariable_ids,
       coalesce((SELECT list({id: variant_id, name: t.name, assessment_id: t.assessment_id} ORDER BY variant_id)
                 FROM links l JOIN first_variants t USING (variant_id)
                 WHERE l.variable_id = b.variable_id), []) AS variants,
       coalesce((SELECT list_sort(list(DISTINCT enumeration_en)) FROM raw_enumeration e
                 WHERE e.variable_id = b.variable_id AND enumeration_en <> ''), []) AS option_labels
FROM bridge b
JOIN first_variables v ON v.variable_id = b.variable_id
LEFT JOIN first_variables p ON p.variable_id = v.subvariable_of

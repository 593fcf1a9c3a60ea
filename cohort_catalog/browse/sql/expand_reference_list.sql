SELECT variable_id, variant_id, variable_name, t.name AS variant_name, assessment_id
FROM links JOIN first_variables USING (variable_id) JOIN first_variants t USING (variant_id)

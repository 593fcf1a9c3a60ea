SELECT *, n_variables * n_participants AS n_cells
FROM (
    SELECT variant_id, assessment_id,
           (SELECT count(*) FROM links l SEMI JOIN raw_variable USING (variable_id)
            WHERE l.variant_id = t.variant_id) AS n_variables,
           (SELECT count(*) FROM done WHERE done.variant_id = t.variant_id) AS n_participants
    FROM first_variants t
)

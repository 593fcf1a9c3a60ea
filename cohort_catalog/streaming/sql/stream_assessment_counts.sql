SELECT assessment_id, count(*) AS n_rows, count(DISTINCT ll_nr) AS n_participants
FROM facts JOIN variant_assessments USING (variant_id) GROUP BY assessment_id

SELECT pattern, n_assessments, count(*) AS n_participants
FROM (
    SELECT coalesce(string_agg(assessment_id::VARCHAR, ',' ORDER BY assessment_id), '') AS pattern,
           count(assessment_id)::INT AS n_assessments
    FROM participants LEFT JOIN attended USING (ll_nr) GROUP BY ll_nr
)
GROUP BY pattern, n_assessments

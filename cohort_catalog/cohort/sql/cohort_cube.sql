SELECT IF(grouping(assessment_id) = 1, 'all', assessment_id::VARCHAR) AS assessment,
       IF(grouping(p.gender) = 1, 'all', coalesce(p.gender::VARCHAR, 'unknown')) AS gender,
       IF(grouping(age_group_at1a) = 1, 'all', coalesce(age_group_at1a::VARCHAR, 'unknown')) AS age_group,
       count(DISTINCT ll_nr) AS n_participants
FROM attended JOIN participants p USING (ll_nr)
GROUP BY CUBE (assessment_id, p.gender, age_group_at1a) HAVING count(*) > 0

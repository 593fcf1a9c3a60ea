WITH RECURSIVE below(variable_id, status, root_id, depth) AS (
    SELECT v.variable_id, IF(v.subvariable_of IS NULL, 'rooted', 'dangling'), v.variable_id, 0
    FROM first_variables v ANTI JOIN first_variables p ON p.variable_id = v.subvariable_of
    UNION ALL
    SELECT c.variable_id, status, root_id, depth + 1
    FROM below JOIN first_variables c ON c.subvariable_of = below.variable_id
)
SELECT variable_id, coalesce(status, 'loop') AS status, root_id, depth
FROM first_variables LEFT JOIN below USING (variable_id)

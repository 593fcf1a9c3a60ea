WITH RECURSIVE family(head, member) AS (
    SELECT variable_id, variable_id FROM first_variables
    UNION
    SELECT head, c.variable_id FROM family JOIN first_variables c ON c.subvariable_of = member
)
SELECT head AS variable_id, count(DISTINCT member) - 1 AS n_descendants, count(DISTINCT variant_id) AS n_variants
FROM family LEFT JOIN links ON links.variable_id = member
GROUP BY head

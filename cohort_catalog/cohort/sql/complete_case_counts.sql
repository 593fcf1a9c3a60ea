WITH asked AS (SELECT subsection_name, variable_id, variants FROM bridge JOIN link_lists USING (variable_id)),
sizes AS (
    SELECT subsection_name, count(*) AS n_variables, count(DISTINCT variants) AS n_sets FROM asked GROUP BY ALL
),
-- Variables with equal lists are covered by the same people, so one stands for all.
covered AS (
    SELECT subsection_name, ll_nr, count(DISTINCT variable_id) AS n_sets
    FROM (SELECT subsection_name, min(variable_id) AS variable_id FROM asked GROUP BY subsection_name, variants)
    JOIN links USING (variable_id) JOIN done USING (variant_id)
    GROUP BY subsection_name, ll_nr
)
SELECT subsection_name, n_variables, count(ll_nr) AS n_complete
FROM sizes LEFT JOIN covered USING (subsection_name, n_sets)
GROUP BY subsection_name, n_variables

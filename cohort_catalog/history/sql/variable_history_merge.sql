WITH states AS (
    SELECT variable_id, variable_name AS name, label, section_name, subsection_name, release, step,
           step - row_number() OVER (
               PARTITION BY variable_id, variable_name, label, section_name, subsection_name ORDER BY step
           ) AS run
    FROM snapshots
),
runs AS (SELECT * EXCLUDE (release, step), min(release) AS valid_from, max(step) + 1 AS ending FROM states GROUP BY ALL)
SELECT variable_id, valid_from, release AS valid_to, name, label, section_name, subsection_name
FROM runs LEFT JOIN variable_releases ON step = ending

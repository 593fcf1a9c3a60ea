WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([subsection_name, alt_subsection_name]) AS a,
                    unnest([alt_subsection_name, subsection_name]) AS b
    FROM raw_variable WHERE subsection_name IS NOT NULL AND alt_subsection_name IS NOT NULL
),
reach(origin, name) AS (
    SELECT name, name FROM subsections
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = name
)
SELECT origin AS subsection_name, min(name) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY origin

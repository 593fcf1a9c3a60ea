WITH sized AS (
    SELECT u.id, u.name, u.wiki, count(b.id) AS n_variables
    FROM subsections u LEFT JOIN bridge b ON b.subsection_id = u.id GROUP BY ALL
)
SELECT s.id, s.name,
       coalesce((SELECT list(sized ORDER BY sized.id) FROM paths p JOIN sized ON sized.id = p.subsection_id
                 WHERE p.section_id = s.id), []) AS subsections,
       (SELECT count(DISTINCT variable_id) FROM paths p JOIN bridge USING (subsection_id)
        WHERE p.section_id = s.id) AS n_variables
FROM sections s

SELECT v.variable_id AS id, v.variable_name AS name, v.label,
       (SELECT string_agg(variant_id::VARCHAR, ',' ORDER BY variant_id::VARCHAR)
        FROM release_links l WHERE l.release = v.release AND l.variable_id = v.variable_id) AS variants,
       v.definition_en, v.definition_nl, v.subvariable_of, concat_ws(',', p.id, a.id) AS subsections
FROM release_variables v JOIN verdicts USING (release)
LEFT JOIN release_subsections p ON p.release = v.release AND p.name = v.subsection_name
LEFT JOIN release_subsections a ON a.release = v.release AND a.name = v.alt_subsection_name
WHERE v.release = '2023-12_fix' AND status = 'published'

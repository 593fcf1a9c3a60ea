SELECT row_number() OVER (ORDER BY section_id, subsection_id) - 1 AS id, section_id, subsection_id FROM paths

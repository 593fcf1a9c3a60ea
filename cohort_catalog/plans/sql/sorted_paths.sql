SELECT row_number() OVER (ORDER BY section_name, subsection_name) - 1 AS position, section_name, subsection_name
FROM paths

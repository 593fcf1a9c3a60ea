SELECT row_pos, role, section_name, subsection_name
FROM filings WHERE section_name IS NOT NULL AND subsection_name IS NOT NULL

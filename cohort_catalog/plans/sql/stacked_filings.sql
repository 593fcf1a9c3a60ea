SELECT row_pos, role, section_name, subsection_name FROM filings

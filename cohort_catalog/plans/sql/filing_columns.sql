SELECT row_pos, variable_id, section_name, alt_section_name, subsection_name, alt_subsection_name, wiki_hyperlink
FROM raw_variable

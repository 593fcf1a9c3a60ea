SELECT section_name, subsection_name, section_id, subsection_id FROM paths

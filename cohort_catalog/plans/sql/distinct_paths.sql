SELECT section_name, subsection_name FROM paths

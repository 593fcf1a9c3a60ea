SELECT row_pos, wiki_hyperlink AS wiki, role, subsection_name AS name FROM filings WHERE subsection_name IS NOT NULL

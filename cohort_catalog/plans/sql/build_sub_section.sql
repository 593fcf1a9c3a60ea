SELECT id, name, wiki FROM subsections

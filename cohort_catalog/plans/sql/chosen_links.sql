SELECT name, wiki FROM subsections

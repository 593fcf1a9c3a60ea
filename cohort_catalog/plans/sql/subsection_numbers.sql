SELECT id, name FROM subsections

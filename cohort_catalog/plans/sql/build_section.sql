SELECT id, name FROM sections

"""Column expressions: CSV cells, id lists and text."""

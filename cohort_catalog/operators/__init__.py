"""Generic distributed DataFrame operators, independent of the catalogue."""

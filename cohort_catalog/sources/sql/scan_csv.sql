SELECT * FROM release_variables

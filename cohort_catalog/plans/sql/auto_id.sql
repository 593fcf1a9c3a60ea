SELECT row_pos, (row_number() OVER (ORDER BY row_pos) - 1)::VARCHAR AS id, variable_id AS variable, enumeration_code AS code
FROM raw_enumeration

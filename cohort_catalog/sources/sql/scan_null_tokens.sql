SELECT release, file, column_name, count(cell) AS n_rows, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (marked) AS n_marked, count(text) AS n_values
FROM (SELECT release, file, unnest(list_distinct(header)) AS column_name FROM headers)
LEFT JOIN cells USING (release, file, column_name)
GROUP BY release, file, column_name

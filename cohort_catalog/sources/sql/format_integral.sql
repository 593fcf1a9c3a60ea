SELECT release, file, column_name, cell AS value, number::VARCHAR AS written, count(*) AS n_rows
FROM cells JOIN listed_columns USING (file, column_name)
WHERE expected = 'int' AND number IS NOT NULL AND contains(cell, '.')
GROUP BY ALL

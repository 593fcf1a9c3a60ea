SELECT DISTINCT o.release, l.file, '' AS column_name, 'absent_file' AS finding
FROM objects o JOIN listed_columns l ON true
WHERE o.release || '/' || l.file NOT IN (SELECT object_key FROM objects)
UNION ALL
SELECT release, file, column_name, 'absent_column'
FROM headers JOIN listed_columns USING (file) WHERE NOT list_contains(header, column_name)
UNION ALL
SELECT release, file, column_name, 'extra_column'
FROM (SELECT release, file, unnest(list_distinct(header)) AS column_name FROM headers)
ANTI JOIN listed_columns USING (file, column_name)

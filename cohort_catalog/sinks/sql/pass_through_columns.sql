SELECT entity, column_name, coalesce(text, '') AS value, count(*) AS n_rows
FROM cells JOIN latest USING (release)
JOIN (VALUES
    ('agegroup.csv', 'age_group'), ('gender.csv', 'gender_group'),
    ('assessment.csv', 'assessment'), ('variable-enumeration.csv', 'variable_enum')
) AS keeping(file, entity) USING (file)
ANTI JOIN listed_columns USING (file, column_name)
GROUP BY ALL

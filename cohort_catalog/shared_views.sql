-- Views that the statements in the sql folders share. DuckDB evaluates only those that are used.
WITH

-- The Parquet release.

filings AS (
    SELECT row_pos, variable_id, 0 AS role, section_name, subsection_name, wiki_hyperlink FROM raw_variable
    UNION ALL
    SELECT row_pos, variable_id, 1, alt_section_name, alt_subsection_name, wiki_hyperlink FROM raw_variable
),
sections AS (
    SELECT row_number() OVER (ORDER BY section_name) - 1 AS id, section_name AS name
    FROM filings WHERE section_name IS NOT NULL GROUP BY section_name
),
subsections AS (
    SELECT row_number() OVER (ORDER BY subsection_name) - 1 AS id, subsection_name AS name,
           first(wiki_hyperlink ORDER BY role, row_pos) AS wiki
    FROM filings WHERE subsection_name IS NOT NULL GROUP BY subsection_name
),
paths AS (
    SELECT DISTINCT f.section_name, f.subsection_name, s.id AS section_id, u.id AS subsection_id
    FROM filings f JOIN sections s ON s.name = f.section_name JOIN subsections u ON u.name = f.subsection_name
),
bridge AS (
    SELECT row_number() OVER (ORDER BY u.id, f.variable_id) - 1 AS id,
           u.id AS subsection_id, f.subsection_name, f.variable_id
    FROM filings f JOIN subsections u ON u.name = f.subsection_name
    WHERE f.variable_id IS NOT NULL GROUP BY u.id, f.subsection_name, f.variable_id
),
links AS (
    SELECT DISTINCT variable_id, variant_id FROM raw_whatwhen WHERE variable_id IS NOT NULL AND variant_id IS NOT NULL
),
link_lists AS (
    SELECT variable_id, string_agg(variant_id::VARCHAR, ',' ORDER BY variant_id::VARCHAR) AS variants,
           count(*) AS n_variants
    FROM links GROUP BY variable_id
),
variable_rows AS (
    SELECT v.*, l.variants, p.id AS subsection_id, a.id AS alt_subsection_id, concat_ws(',', p.id, a.id) AS subsections
    FROM raw_variable v
    LEFT JOIN link_lists l ON l.variable_id = v.variable_id
    LEFT JOIN subsections p ON p.name = v.subsection_name
    LEFT JOIN subsections a ON a.name = v.alt_subsection_name
),
first_variables AS (
    SELECT * FROM raw_variable WHERE variable_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY variable_id ORDER BY row_pos) = 1
),
first_variants AS (
    SELECT * FROM raw_variant WHERE variant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY row_pos) = 1
),
variant_assessments AS (
    SELECT DISTINCT variant_id, assessment_id FROM raw_variant WHERE assessment_id IS NOT NULL
),
named_variants AS (
    SELECT v.variant_id, a.name FROM raw_variant v JOIN raw_assessment a USING (assessment_id)
    WHERE v.variant_id IS NOT NULL
),
participants AS (
    SELECT row_number() OVER (ORDER BY row_pos) - 1 AS ll_nr, * FROM raw_who
),
published_participants AS (
    SELECT row_pos, ll_nr, gender AS gender_group, age_group_at1a AS age_group_at_1a,
           age_group_at2a AS age_group_at_2a, age_group_at3a AS age_group_at_3a, date_of_birth AS year_of_birth,
           subcohortgwas AS subcohortgwas_group, subcohortugli AS subcohortugli_group,
           subcohortdeep AS subcohortdeep_group, subcohortdag3 AS subcohortdag3_group
    FROM participants
),
facts AS (
    SELECT p.ll_nr, f.row_pos, f.variant_id FROM participants p JOIN raw_whowhen f USING (participant_id)
),
done AS (
    SELECT DISTINCT ll_nr, variant_id FROM facts WHERE variant_id IS NOT NULL
),
attended AS (
    SELECT DISTINCT ll_nr, assessment_id FROM done JOIN variant_assessments USING (variant_id)
),

-- The releases in the bucket.

listed_columns AS (
    SELECT file, unnest(string_split(names, ' ')) AS column_name, expected
    FROM (VALUES
        ('agegroup.csv', 'AGEGROUP_ID', 'int'), ('agegroup.csv', 'LABEL', 'text'),
        ('gender.csv', 'GENDER_ID', 'int'), ('gender.csv', 'LABEL', 'text'),
        ('assessment.csv', 'ASSESSMENT_ID', 'int'), ('assessment.csv', 'NAME', 'text'),
        ('variant.csv', 'VARIANT_ID ASSESSMENT_ID', 'int'), ('variant.csv', 'NAME', 'text'),
        ('variable.csv', 'VARIABLE_ID SUBVARIABLE_OF', 'int'),
        ('variable.csv', 'VARIABLE_NAME LABEL DEFINITION_EN DEFINITION_NL WIKI_HYPERLINK', 'text'),
        ('variable.csv', 'SECTION_NAME SUBSECTION_NAME ALT_SECTION_NAME ALT_SUBSECTION_NAME', 'text'),
        ('variable-enumeration.csv', 'VARIABLE_ID ENUMERATION_CODE', 'int'),
        ('variable-enumeration.csv', 'ENUMERATION_NL ENUMERATION_EN', 'text'),
        ('whatwhen.csv', 'VARIABLE_ID VARIANT_ID', 'int'),
        ('who.csv', 'PARTICIPANT_ID', 'text'),
        ('who.csv', 'GENDER AGE_GROUP_AT1A AGE_GROUP_AT2A AGE_GROUP_AT3A DATE_OF_BIRTH', 'int'),
        ('who.csv', 'SUBCOHORTGWAS SUBCOHORTUGLI SUBCOHORTDEEP SUBCOHORTDAG3', 'bool'),
        ('whowhen.csv', 'PARTICIPANT_ID', 'text'), ('whowhen.csv', 'VARIANT_ID', 'int')
    ) AS listed(file, names, expected)
),
entities AS (
    SELECT unnest(['age_group', 'gender_group', 'assessment', 'section', 'sub_section', 'tree',
                   'subsection_variable', 'variable_enum', 'variant', 'variable', 'who', 'who_when']) AS entity
),
objects AS (
    SELECT *, split_part(object_key, '/', 1) AS release, object_key[strpos(object_key, '/') + 1:] AS file
    FROM bucket_objects WHERE contains(object_key, '/')
),
records AS (
    SELECT o.object_key, o.release, o.file, r.record_text,
           row_number() OVER (PARTITION BY o.object_key ORDER BY r.record_pos) AS record_nr
    FROM objects o JOIN bucket_records r USING (object_key) WHERE o.header_line IS NOT NULL
),
split_lines AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM (FROM records UNION ALL SELECT object_key, release, file, header_line, 0 FROM objects)
    WHERE file IN (SELECT file FROM listed_columns)
),
headers AS (
    SELECT release, file, coalesce(fields, []) AS header FROM split_lines WHERE record_nr = 0
),
split_records AS (
    SELECT *, len(fields) > len(header) AS overlong
    FROM split_lines JOIN headers USING (release, file) WHERE record_nr > 0 AND trim(record_text, ' ') <> ''
),
cell_texts AS (
    SELECT release, file, record_nr, column_name, coalesce(fields[list_position(header, column_name)], '') AS cell,
           file <> 'variable-enumeration.csv' AND cell IN (
               'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) AS marked,
           try_cast(regexp_extract(cell, '^-?([0-9]+)(\.[0-9]+)?$', 1) AS HUGEINT) AS whole,
           rtrim(split_part(cell, '.', 2), '0') AS fraction
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM split_records WHERE NOT overlong)
),
cells AS (
    SELECT release, file, record_nr, column_name, cell, marked,
           IF(cell = '' OR marked, NULL, cell) AS text,
           try_cast(IF(starts_with(cell, '-'), -1, 1)
                    * (whole + (fraction > '5' OR (fraction = '5' AND whole % 2 = 1))::INT) AS BIGINT) AS number,
           CASE WHEN lower(cell) IN ('1', 'true') THEN true WHEN lower(cell) IN ('0', 'false') THEN false END AS flag
    FROM cell_texts
),
-- One row per row of a file. Its cells are maps by column name, read as text, number and flag.
file_rows AS (
    SELECT release, file, row_number() OVER (PARTITION BY release, file ORDER BY record_nr) - 1 AS row_nr,
           map_from_entries(list((column_name, text))) AS text,
           map_from_entries(list((column_name, number))) AS number,
           map_from_entries(list((column_name, flag))) AS flag
    FROM cells GROUP BY release, file, record_nr
),
misfit_cells AS (
    SELECT * FROM cells JOIN listed_columns USING (file, column_name)
    WHERE text IS NOT NULL AND ((expected = 'int' AND number IS NULL) OR (expected = 'bool' AND flag IS NULL))
),
complete_releases AS (
    SELECT release FROM headers JOIN listed_columns USING (file) WHERE list_contains(header, column_name)
    GROUP BY release HAVING count(*) = (SELECT count(*) FROM listed_columns)
),
release_variables AS (
    SELECT release, row_nr, number['VARIABLE_ID'] AS variable_id, text['VARIABLE_NAME'] AS variable_name,
           text['LABEL'] AS label, text['DEFINITION_EN'] AS definition_en, text['DEFINITION_NL'] AS definition_nl,
           number['SUBVARIABLE_OF'] AS subvariable_of, text['SECTION_NAME'] AS section_name,
           text['SUBSECTION_NAME'] AS subsection_name, text['ALT_SECTION_NAME'] AS alt_section_name,
           text['ALT_SUBSECTION_NAME'] AS alt_subsection_name, text['WIKI_HYPERLINK'] AS wiki_hyperlink
    FROM file_rows WHERE file = 'variable.csv'
),
variable_releases AS (
    SELECT release, row_number() OVER (ORDER BY release) AS step FROM objects WHERE file = 'variable.csv'
),
snapshots AS (
    SELECT * FROM release_variables JOIN variable_releases USING (release) WHERE variable_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release, variable_id ORDER BY row_nr) = 1
),
release_filings AS (
    SELECT release, variable_id, section_name, subsection_name FROM release_variables
    UNION
    SELECT release, variable_id, alt_section_name, alt_subsection_name FROM release_variables
),
release_subsections AS (
    SELECT release, row_number() OVER (PARTITION BY release ORDER BY subsection_name) - 1 AS id, subsection_name AS name
    FROM release_filings WHERE subsection_name IS NOT NULL GROUP BY release, subsection_name
),
release_links AS (
    SELECT DISTINCT release, number['VARIABLE_ID'] AS variable_id, number['VARIANT_ID'] AS variant_id
    FROM file_rows WHERE file = 'whatwhen.csv' AND variant_id IS NOT NULL
),
release_facts AS (
    SELECT p.release, row_number() OVER (PARTITION BY p.release ORDER BY p.row_nr, f.row_nr) - 1 AS id,
           p.row_nr AS ll_nr, f.number['VARIANT_ID'] AS variant_id
    FROM file_rows p JOIN file_rows f ON f.release = p.release AND f.text['PARTICIPANT_ID'] = p.text['PARTICIPANT_ID']
    WHERE p.file = 'who.csv' AND f.file = 'whowhen.csv'
),
-- The key of every row of every built table.
release_keys(release, entity, id) AS (
    SELECT release, entity, IF(entity = 'who', row_nr, number[key_column])
    FROM file_rows JOIN (VALUES
        ('agegroup.csv', 'age_group', 'AGEGROUP_ID'), ('gender.csv', 'gender_group', 'GENDER_ID'),
        ('assessment.csv', 'assessment', 'ASSESSMENT_ID'), ('variant.csv', 'variant', 'VARIANT_ID'),
        ('variable.csv', 'variable', 'VARIABLE_ID'), ('variable-enumeration.csv', 'variable_enum', NULL),
        ('who.csv', 'who', NULL)
    ) AS keyed(file, entity, key_column) USING (file)
    UNION ALL SELECT release, 'sub_section', id FROM release_subsections
    UNION ALL SELECT release, 'who_when', id FROM release_facts
    UNION ALL SELECT release, 'section', row_number() OVER (PARTITION BY release) - 1
    FROM release_filings WHERE section_name IS NOT NULL GROUP BY release, section_name
    UNION ALL SELECT release, 'tree', row_number() OVER (PARTITION BY release) - 1
    FROM release_filings WHERE section_name IS NOT NULL AND subsection_name IS NOT NULL
    GROUP BY release, section_name, subsection_name
    UNION ALL SELECT release, 'subsection_variable', row_number() OVER (PARTITION BY release) - 1
    FROM release_filings WHERE variable_id IS NOT NULL AND subsection_name IS NOT NULL
    GROUP BY release, variable_id, subsection_name
),
-- One row per offending row and attribute.
release_violations(release, rule) AS (
    SELECT release, 'types' FROM misfit_cells
    UNION ALL SELECT release, 'required' FROM release_keys WHERE id IS NULL AND entity <> 'variable_enum'
    UNION ALL SELECT release, 'required' FROM release_facts WHERE variant_id IS NULL
    UNION ALL SELECT release, 'required' FROM cells JOIN listed_columns USING (file, column_name)
    WHERE CASE expected WHEN 'int' THEN number IS NULL WHEN 'bool' THEN flag IS NULL ELSE text IS NULL END
      AND (expected = 'bool' OR file || ' ' || column_name IN (
          'agegroup.csv LABEL', 'gender.csv LABEL', 'assessment.csv NAME', 'variable.csv VARIABLE_NAME',
          'variable-enumeration.csv VARIABLE_ID', 'who.csv GENDER', 'who.csv DATE_OF_BIRTH'))
    UNION ALL SELECT release, 'unique' FROM release_keys WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY release, entity, id) > 1
    UNION ALL SELECT release, rule FROM (
        SELECT release, 'references' AS rule, 'variable' AS entity, subvariable_of AS id FROM release_variables
        UNION ALL SELECT release, 'references', 'variable', number['VARIABLE_ID']
        FROM file_rows WHERE file = 'variable-enumeration.csv'
        UNION ALL SELECT release, 'references', 'variant', variant_id FROM release_facts
        UNION ALL SELECT release, 'reference_lists', 'variant', variant_id
        FROM release_variables JOIN release_links USING (release, variable_id)
    ) pointers ANTI JOIN release_keys USING (release, entity, id) WHERE id IS NOT NULL
),
verdicts AS (
    SELECT DISTINCT release,
           CASE WHEN release NOT IN (FROM complete_releases) THEN 'incomplete'
                WHEN release IN (SELECT release FROM split_records WHERE overlong) THEN 'bad_lines'
                WHEN release IN (SELECT release FROM release_violations) THEN 'invalid'
                ELSE 'published'
           END AS status
    FROM objects
),
latest AS (
    SELECT max(release) AS release FROM objects
)

WITH personal_fields AS (
    SELECT object_key, record_pos, record_text, list_transform(
               regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM (SELECT object_key, record_pos, record_text FROM bucket_records
          UNION ALL SELECT object_key, NULL, header_line FROM bucket_objects)
),
personal AS (
    SELECT object_key, strlen(record_text) + 1 AS header_bytes, list_position(fields, 'PARTICIPANT_ID') AS place
    FROM personal_fields WHERE record_pos IS NULL AND place > 0
),
identified AS (
    SELECT object_key, record_text, IF(trim(record_text, ' ') = '', NULL, fields[place]) AS id
    FROM personal_fields JOIN personal USING (object_key) WHERE record_pos IS NOT NULL
),
members AS (
    SELECT release, id FROM identified JOIN objects USING (object_key)
    WHERE file = 'who.csv' AND id NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
departed AS (
    SELECT id FROM members EXCEPT SELECT id FROM members WHERE release = (SELECT max(release) FROM members)
)
SELECT object_key, count(d.id) AS n_removed, count(record_text) - count(d.id) AS n_kept,
       (header_bytes + coalesce(sum(strlen(record_text) + 1) FILTER (d.id IS NULL), 0))::BIGINT AS n_bytes
FROM personal LEFT JOIN identified i USING (object_key) LEFT JOIN departed d ON d.id = i.id
GROUP BY object_key, header_bytes

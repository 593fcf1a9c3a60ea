SELECT object_key, record_nr, record_text
FROM records JOIN latest USING (release)
WHERE file IN (SELECT file FROM listed_columns)

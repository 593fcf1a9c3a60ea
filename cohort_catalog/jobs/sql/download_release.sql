SELECT o.file AS path, o.release, count(r.record_nr) AS n_records,
       (coalesce(strlen(o.header_line) + 1, 0) + coalesce(sum(strlen(r.record_text) + 1), 0))::BIGINT AS n_bytes
FROM objects o JOIN latest USING (release) LEFT JOIN records r USING (object_key)
GROUP BY o.file, o.release, o.header_line

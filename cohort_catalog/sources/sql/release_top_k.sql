SELECT release, (row_number() OVER (ORDER BY release DESC))::INT AS place, count(*) AS n_objects,
       (SELECT count(*) FROM records r WHERE r.release = o.release) AS n_records
FROM objects o GROUP BY release
QUALIFY place <= 5

WITH newest AS (SELECT * FROM release_subsections WHERE release = (SELECT max(release) FROM variable_releases))
SELECT s.release, s.id, s.name, newest.id AS latest_id
FROM release_subsections s LEFT JOIN newest USING (name)
WHERE s.release < (SELECT max(release) FROM variable_releases)

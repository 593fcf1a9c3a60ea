SELECT variable_id AS id, release, variable_name AS name, label, subvariable_of
FROM snapshots WHERE release = (SELECT max(release) FROM snapshots)

SELECT agegroup_id AS id, label AS name FROM raw_agegroup

SELECT gender_id AS id, lower(label) AS name FROM raw_gender

SELECT assessment_id AS id, name FROM raw_assessment

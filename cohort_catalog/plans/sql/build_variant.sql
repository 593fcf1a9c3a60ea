SELECT variant_id AS id, name, assessment_id FROM raw_variant

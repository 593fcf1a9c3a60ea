SELECT source, outcome, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (
    SELECT 'whowhen' AS source, participant_id AS id,
           CASE WHEN participant_id IS NULL THEN 'null_id'
                WHEN n_owners IS NULL THEN 'unknown_id'
                WHEN n_owners > 1 THEN 'multiplied'
                ELSE 'kept'
           END AS outcome
    FROM raw_whowhen
    LEFT JOIN (SELECT participant_id, count(*) AS n_owners FROM raw_who GROUP BY ALL) USING (participant_id)
    UNION ALL
    SELECT 'whatwhen', variable_id::VARCHAR,
           CASE WHEN variable_id IS NULL THEN 'null_id'
                WHEN variable_id NOT IN (SELECT variable_id FROM first_variables) THEN 'unknown_id'
                WHEN variant_id IS NULL THEN 'null_variant'
                WHEN row_number() OVER (PARTITION BY variable_id, variant_id) > 1 THEN 'merged'
                ELSE 'kept'
           END
    FROM raw_whatwhen
)
GROUP BY source, outcome

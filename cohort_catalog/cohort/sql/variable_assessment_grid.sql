WITH grid AS (
    SELECT variable_id, assessment_id, list(variant_id ORDER BY variant_id) AS variant_ids
    FROM links JOIN variant_assessments USING (variant_id) SEMI JOIN raw_variable USING (variable_id)
    GROUP BY variable_id, assessment_id
),
reached AS (
    SELECT variant_ids, count(DISTINCT ll_nr) AS n
    FROM (SELECT DISTINCT variant_ids, unnest(variant_ids) AS variant_id FROM grid)
    JOIN done USING (variant_id) JOIN participants USING (ll_nr)
    WHERE subcohortgwas GROUP BY variant_ids
)
SELECT variable_id, assessment_id, variant_ids, coalesce(n, 0) AS n_participants
FROM grid LEFT JOIN reached USING (variant_ids)

WITH sets AS (SELECT variable_id, list(variant_id ORDER BY variant_id) AS ids FROM links GROUP BY variable_id),
reached AS (
    SELECT ids, count(DISTINCT ll_nr) AS n
    FROM (SELECT DISTINCT ids, unnest(ids) AS variant_id FROM sets) JOIN done USING (variant_id) GROUP BY ids
)
SELECT variable_id, coalesce(len(ids), 0) AS n_variants, coalesce(n, 0) AS n_participants
FROM first_variables LEFT JOIN sets USING (variable_id) LEFT JOIN reached USING (ids)

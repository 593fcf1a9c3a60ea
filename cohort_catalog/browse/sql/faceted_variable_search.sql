WITH hits AS (
    SELECT * FROM first_variables WHERE contains(lower(variable_name), 'sleep') OR contains(lower(label), 'sleep')
)
SELECT variable_id, variable_name AS name,
       IF(variable_id IN (SELECT variable_id FROM hits), 'self', 'subvariable') AS matched_by,
       list_sort(list(DISTINCT variant_id)) AS variant_ids
FROM first_variables JOIN links USING (variable_id) JOIN named_variants n USING (variant_id)
WHERE n.name IN ('1A', '2A', '3A') AND variable_id IN (SELECT unnest([variable_id, subvariable_of]) FROM hits)
GROUP BY variable_id, variable_name

WITH compared AS (
    SELECT coalesce(n.step, o.step + 1) AS step, coalesce(n.variable_id, o.variable_id) AS variable_id,
           CASE WHEN o.step IS NULL THEN 'added' WHEN n.step IS NULL THEN 'removed' ELSE 'changed' END AS change,
           [IF(o.variable_name IS DISTINCT FROM n.variable_name, 'VARIABLE_NAME', NULL),
            IF(o.label IS DISTINCT FROM n.label, 'LABEL', NULL),
            IF(o.definition_en IS DISTINCT FROM n.definition_en, 'DEFINITION_EN', NULL),
            IF(o.definition_nl IS DISTINCT FROM n.definition_nl, 'DEFINITION_NL', NULL),
            IF(o.section_name IS DISTINCT FROM n.section_name, 'SECTION_NAME', NULL),
            IF(o.subsection_name IS DISTINCT FROM n.subsection_name, 'SUBSECTION_NAME', NULL),
            IF(o.alt_section_name IS DISTINCT FROM n.alt_section_name, 'ALT_SECTION_NAME', NULL),
            IF(o.alt_subsection_name IS DISTINCT FROM n.alt_subsection_name, 'ALT_SUBSECTION_NAME', NULL)] AS differing
    FROM snapshots o FULL JOIN snapshots n ON n.step = o.step + 1 AND n.variable_id = o.variable_id
)
SELECT release, variable_id, change,
       list_filter(differing, lambda name: name IS NOT NULL AND change = 'changed') AS changed_columns
FROM compared JOIN variable_releases USING (step)
WHERE step > 1 AND (change <> 'changed' OR len(changed_columns) > 0)

WITH in_waves AS (
    SELECT variable_id, t.name FROM links JOIN first_variants t USING (variant_id)
    WHERE t.assessment_id IN (SELECT assessment_id FROM raw_assessment WHERE name IN ('1A', '2A'))
),
passing(filter_name, variable_id) AS (
    SELECT 'assessment', variable_id FROM in_waves
    UNION SELECT 'variant', variable_id FROM in_waves WHERE contains(lower(name), 'intake')
    UNION SELECT 'parent', v.variable_id FROM first_variables v JOIN first_variables p ON p.variable_id = v.subvariable_of
          WHERE contains(lower(p.variable_name), 'sleep')
    UNION SELECT 'option', variable_id FROM raw_enumeration WHERE lower(enumeration_en) = 'yes'
)
SELECT filter_name, b.id, b.subsection_id, b.subsection_name, variable_id, v.variable_name
FROM (
    FROM passing
    UNION SELECT 'combined', variable_id FROM passing SEMI JOIN in_waves USING (variable_id)
          WHERE filter_name IN ('parent', 'option')
) JOIN bridge b USING (variable_id) JOIN first_variables v USING (variable_id)

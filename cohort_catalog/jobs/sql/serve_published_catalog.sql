WITH served AS (
    SELECT release FROM verdicts JOIN latest USING (release) WHERE status = 'published'
),
asked AS (
    SELECT release, s.id AS subsection_id, t.number['ASSESSMENT_ID'] AS assessment_id, subsection_name, variable_id, variant_id
    FROM served JOIN release_filings USING (release) JOIN release_links USING (release, variable_id)
    JOIN release_subsections s USING (release) JOIN file_rows t USING (release)
    WHERE s.name = subsection_name AND t.file = 'variant.csv' AND t.number['VARIANT_ID'] = variant_id
      AND assessment_id IS NOT NULL
),
reached AS (
    SELECT subsection_id, assessment_id, count(DISTINCT ll_nr) AS n_participants
    FROM (SELECT DISTINCT release, subsection_id, assessment_id, variant_id FROM asked)
    LEFT JOIN release_facts USING (release, variant_id) GROUP BY ALL
),
assessment_names AS (
    SELECT number['ASSESSMENT_ID'] AS assessment_id, text['NAME'] AS assessment_name
    FROM served JOIN file_rows USING (release) WHERE file = 'assessment.csv'
)
SELECT subsection_id, assessment_id, subsection_name, assessment_name, count(DISTINCT variable_id) AS n_variables,
       list_sort(list(DISTINCT variant_id)) AS variant_ids, n_participants
FROM asked JOIN reached USING (subsection_id, assessment_id) LEFT JOIN assessment_names USING (assessment_id)
GROUP BY ALL

WITH steps AS (
    SELECT release, row_number() OVER (ORDER BY release) AS step
    FROM objects WHERE file IN ('who.csv', 'whowhen.csv') GROUP BY release HAVING count(*) = 2
),
members AS (
    SELECT DISTINCT step, text['PARTICIPANT_ID'] AS person FROM file_rows JOIN steps USING (release) WHERE file = 'who.csv'
),
participations AS (
    SELECT DISTINCT * FROM (
        SELECT step, text['PARTICIPANT_ID'] AS person, number['VARIANT_ID'] AS variant_id
        FROM file_rows JOIN steps USING (release) WHERE file = 'whowhen.csv' AND variant_id IS NOT NULL
    ) JOIN members USING (step, person)
),
compared AS (
    SELECT step, person, variant_id, bool_or(later) AS in_later, bool_or(NOT later) AS in_earlier
    FROM (SELECT *, true AS later FROM participations
          UNION ALL SELECT step + 1, person, variant_id, false FROM participations)
    GROUP BY ALL
)
SELECT release, variant_id,
       count(*) FILTER (in_later AND in_earlier) AS n_kept,
       count(*) FILTER (NOT in_earlier AND e.person IS NULL) AS n_joined,
       count(*) FILTER (NOT in_earlier AND e.person IS NOT NULL) AS n_added,
       count(*) FILTER (NOT in_later AND l.person IS NULL) AS n_left,
       count(*) FILTER (NOT in_later AND l.person IS NOT NULL) AS n_removed
FROM compared c JOIN steps USING (step)
LEFT JOIN members e ON e.step = c.step - 1 AND e.person = c.person
LEFT JOIN members l ON l.step = c.step AND l.person = c.person
WHERE c.step > 1 GROUP BY release, variant_id

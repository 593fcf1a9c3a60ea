WITH pair AS (
    SELECT release, row_number() OVER (ORDER BY release DESC) AS age FROM objects WHERE file = 'who.csv'
    QUALIFY age <= 2 AND count(*) OVER () >= 2
)
SELECT min(row_nr) FILTER (age = 2) AS old_ll_nr, min(row_nr) FILTER (age = 1) AS new_ll_nr,
       CASE WHEN old_ll_nr IS NULL THEN 'joined'
            WHEN new_ll_nr IS NULL THEN 'left'
            WHEN old_ll_nr = new_ll_nr THEN 'same'
            ELSE 'moved'
       END AS status
FROM file_rows JOIN pair USING (release)
WHERE file = 'who.csv' AND text['PARTICIPANT_ID'] IS NOT NULL
GROUP BY text['PARTICIPANT_ID']

SELECT variant_id, count(*) AS n_rows, count(DISTINCT ll_nr) AS n_participants,
       count(*) FILTER (chosen) AS n_cohort_rows, count(DISTINCT ll_nr) FILTER (chosen) AS n_cohort_participants
FROM facts
JOIN (SELECT ll_nr, subcohortugli AND date_of_birth BETWEEN 1950 AND 1979 AS chosen FROM participants) USING (ll_nr)
WHERE variant_id IS NOT NULL GROUP BY variant_id

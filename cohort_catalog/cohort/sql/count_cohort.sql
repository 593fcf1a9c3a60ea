WITH judged AS (
    SELECT gender IN (SELECT gender_id FROM raw_gender WHERE lower(label) = 'female') AS woman,
           age_group_at1a IN (SELECT agegroup_id FROM raw_agegroup WHERE label IN ('35-49', '50-69')) AS middle_aged,
           date_of_birth BETWEEN 1960 AND 1969 AS sixties,
           subcohortgwas OR subcohortugli AS in_either
    FROM raw_who
)
SELECT unnest(['all', 'women', 'middle_aged_1a', 'born_1960s', 'either_subcohort', 'combined']) AS cohort,
       unnest([count(*), count(*) FILTER (woman), count(*) FILTER (middle_aged), count(*) FILTER (sixties),
               count(*) FILTER (in_either),
               count(*) FILTER (woman AND middle_aged AND sixties AND in_either)]) AS n_participants
FROM judged

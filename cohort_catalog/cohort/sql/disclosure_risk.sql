SELECT view_name, group_size, count(*) AS n_groups, group_size * count(*) AS n_participants
FROM (
    SELECT 'basic' AS view_name, count(*) AS group_size FROM raw_who GROUP BY gender, date_of_birth
    UNION ALL SELECT 'ages', count(*) FROM raw_who
    GROUP BY gender, date_of_birth, age_group_at1a, age_group_at2a, age_group_at3a
    UNION ALL SELECT 'full', count(*) FROM raw_who
    GROUP BY gender, date_of_birth, age_group_at1a, age_group_at2a, age_group_at3a,
             subcohortgwas, subcohortugli, subcohortdeep, subcohortdag3
)
GROUP BY view_name, group_size

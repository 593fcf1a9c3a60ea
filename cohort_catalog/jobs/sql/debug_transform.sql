SELECT row_nr AS ll_nr, number['GENDER'] AS gender_group, number['AGE_GROUP_AT1A'] AS age_group_at_1a,
       number['AGE_GROUP_AT2A'] AS age_group_at_2a, number['AGE_GROUP_AT3A'] AS age_group_at_3a,
       number['DATE_OF_BIRTH'] AS year_of_birth,
       flag['SUBCOHORTGWAS'] AS subcohortgwas_group, flag['SUBCOHORTUGLI'] AS subcohortugli_group,
       flag['SUBCOHORTDEEP'] AS subcohortdeep_group, flag['SUBCOHORTDAG3'] AS subcohortdag3_group
FROM file_rows JOIN complete_releases USING (release)
WHERE release = '2023-12' AND file = 'who.csv'

SELECT variable_id, len(options) AS n_options, min(variable_id) OVER alike AS group_id,
       count(*) OVER alike AS group_size
FROM (
    SELECT variable_id, list_sort(list(DISTINCT (enumeration_code, coalesce(enumeration_en, '')))) AS options
    FROM raw_enumeration SEMI JOIN raw_variable USING (variable_id) GROUP BY variable_id
)
WINDOW alike AS (PARTITION BY options)

SELECT release, number['VARIABLE_ID'] AS variable, number['ENUMERATION_CODE'] AS code,
       coalesce(text['ENUMERATION_NL'], '') AS label_nl, coalesce(text['ENUMERATION_EN'], '') AS label_en
FROM file_rows WHERE file = 'variable-enumeration.csv'

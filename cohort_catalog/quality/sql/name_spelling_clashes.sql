SELECT entity, name, lower(trim(nfc_normalize(name), ' ')) AS plain_name, count(DISTINCT row_pos) AS n_rows
FROM (
    SELECT row_pos, 'section' AS entity, section_name AS name FROM filings
    UNION ALL SELECT row_pos, 'sub_section', subsection_name FROM filings
)
WHERE name IS NOT NULL GROUP BY entity, name
QUALIFY count(*) OVER (PARTITION BY entity, plain_name) > 1

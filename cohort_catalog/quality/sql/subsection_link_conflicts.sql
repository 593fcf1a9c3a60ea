SELECT subsection_name, s.wiki AS kept_link, list_sort(list(DISTINCT wiki_hyperlink)) AS hidden_links,
       count(*) AS n_rows
FROM raw_variable JOIN subsections s ON s.name = subsection_name
WHERE wiki_hyperlink IS NOT NULL AND wiki_hyperlink IS DISTINCT FROM s.wiki
GROUP BY subsection_name, s.wiki

SELECT c.release, e.entity, count(k.entity) AS n_rows, max(k.id) AS max_id
FROM complete_releases c JOIN entities e ON true
LEFT JOIN release_keys k ON k.release = c.release AND k.entity = e.entity
GROUP BY c.release, e.entity

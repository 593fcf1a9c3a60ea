SELECT e.entity, v.release, v.status, IF(v.status = 'published', count(k.entity), NULL) AS n_rows
FROM verdicts v JOIN latest USING (release) JOIN entities e ON true
LEFT JOIN release_keys k ON k.release = v.release AND k.entity = e.entity
GROUP BY e.entity, v.release, v.status

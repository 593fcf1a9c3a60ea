SELECT setting, max(o.release) AS release, count(o.release) AS n_objects
FROM (VALUES ('latest'), ('2023-12'), ('2023'), ('2025-01')) AS settings(setting)
JOIN latest ON true
LEFT JOIN objects o ON o.release = IF(setting = 'latest', latest.release, setting)
GROUP BY setting

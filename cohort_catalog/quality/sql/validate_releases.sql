SELECT c.release, rules.rule, count(v.rule) AS n_violations
FROM complete_releases c
JOIN (VALUES ('types'), ('required'), ('unique'), ('references'), ('reference_lists')) AS rules(rule) ON true
LEFT JOIN release_violations v ON v.release = c.release AND v.rule = rules.rule
GROUP BY c.release, rules.rule

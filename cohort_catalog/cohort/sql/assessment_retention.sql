WITH sizes AS (SELECT assessment_id AS id, count(*) AS n FROM attended GROUP BY id),
shared AS (
    SELECT a.assessment_id AS from_id, b.assessment_id AS to_id, count(*) AS n
    FROM attended a JOIN attended b USING (ll_nr) GROUP BY ALL
)
SELECT f.id AS from_assessment_id, t.id AS to_assessment_id, f.n AS n_from, coalesce(shared.n, 0) AS n_both,
       n_both / n_from AS retention
FROM sizes f JOIN sizes t ON t.id <> f.id LEFT JOIN shared ON from_id = f.id AND to_id = t.id

SELECT facet, coalesce(value, 'unknown') AS value, count(*) AS n_participants,
       count(*) FILTER (ll_nr IN (
           SELECT ll_nr FROM done JOIN named_variants USING (variant_id) WHERE name = '2A'
       )) AS n_selected
FROM (SELECT ll_nr, COLUMNS(* EXCLUDE (ll_nr, row_pos, participant_id))::VARCHAR FROM participants)
UNPIVOT INCLUDE NULLS (value FOR facet IN (COLUMNS(* EXCLUDE (ll_nr))))
GROUP BY 1, 2

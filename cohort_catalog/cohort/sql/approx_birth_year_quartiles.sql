SELECT variant_id, count(*) AS n_years, quantile_disc(date_of_birth, 0.25) AS q1,
       quantile_disc(date_of_birth, 0.5) AS median, quantile_disc(date_of_birth, 0.75) AS q3
FROM done JOIN participants USING (ll_nr)
WHERE date_of_birth IS NOT NULL GROUP BY variant_id

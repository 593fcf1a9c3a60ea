SELECT row_number() OVER (ORDER BY ll_nr, row_pos) - 1 AS id, ll_nr, variant_id FROM facts

SELECT row_pos AS fact_pos, ll_nr, variant_id FROM facts

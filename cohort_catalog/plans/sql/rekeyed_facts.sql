SELECT row_pos, variant_id, ll_nr FROM facts

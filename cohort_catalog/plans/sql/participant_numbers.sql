SELECT row_pos, ll_nr FROM participants

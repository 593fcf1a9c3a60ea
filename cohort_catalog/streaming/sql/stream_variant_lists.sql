SELECT variable_id, variants, n_variants FROM link_lists

SELECT variable_id, variants FROM link_lists

SELECT * EXCLUDE (ll_nr) FROM published_participants

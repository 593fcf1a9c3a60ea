SELECT * EXCLUDE (row_pos) FROM published_participants

SELECT * EXCLUDE (entry_id) FROM ${project_cards} WHERE list_pos <= 50

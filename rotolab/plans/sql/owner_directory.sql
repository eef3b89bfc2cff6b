SELECT team_key, league_id, season, manager, name, owner FROM owner_labels

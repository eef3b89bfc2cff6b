SELECT league_id, season, team_key, date, stat_id, stat_name, value, manager, team_name, fetched_at FROM latest

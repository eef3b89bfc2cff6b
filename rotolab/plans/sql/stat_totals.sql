SELECT league_id, season, team_key, stat_name, sum(value) AS total, count(*) AS n FROM facts GROUP BY ALL

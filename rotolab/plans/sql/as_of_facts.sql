SELECT f.team_key, f.date, f.stat_name, f.value, f.league_id, f.season
FROM facts f JOIN (
    SELECT league_id, season, date, row_number() OVER (PARTITION BY league_id, season ORDER BY date DESC) AS r
    FROM (SELECT DISTINCT league_id, season, date FROM facts)
) d ON d.league_id = f.league_id AND d.season = f.season AND d.date = f.date
WHERE d.r > 7

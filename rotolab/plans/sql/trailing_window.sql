SELECT f.team_key, f.date, f.stat_name, f.value, f.league_id, f.season
FROM facts f JOIN (SELECT league_id, season, max(date) AS last_date FROM facts GROUP BY ALL) l
    ON l.league_id = f.league_id AND l.season = f.season
WHERE datediff('day', f.date, l.last_date) BETWEEN 0 AND 6

SELECT f.league_id, f.season, f.n_days, f.last_date, ls.season_end,
    CAST(datediff('day', f.last_date + INTERVAL 1 DAY, ls.season_end) AS INTEGER) AS n_left
FROM (SELECT league_id, season, CAST(count(DISTINCT date) AS INTEGER) AS n_days, max(date) AS last_date
      FROM facts GROUP BY league_id, season) f
LEFT JOIN (SELECT DISTINCT league_id, season, season_end FROM league_seasons) ls
    ON ls.league_id = f.league_id AND ls.season = f.season

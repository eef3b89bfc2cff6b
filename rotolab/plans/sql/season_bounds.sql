SELECT league_id, season, min(date) AS start_date, max(date) AS end_date, CAST(count(DISTINCT date) AS INTEGER) AS n_days
FROM facts GROUP BY league_id, season

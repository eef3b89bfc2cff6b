SELECT league_id, season, date,
    CASE WHEN played THEN CAST(row_number() OVER (PARTITION BY league_id, season, played ORDER BY date) AS INTEGER) END AS active_day
FROM (SELECT league_id, season, date, bool_or(stat_name = 'AB' AND value > 0) AS played FROM facts GROUP BY ALL)

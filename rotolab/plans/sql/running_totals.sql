SELECT f.team_key, f.stat_name, f.date, a.active_day, f.value,
    sum(f.value) OVER (PARTITION BY f.team_key, f.stat_name ORDER BY f.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM facts f LEFT JOIN (
    SELECT league_id, season, date,
        CASE WHEN played THEN CAST(row_number() OVER (PARTITION BY league_id, season, played ORDER BY date) AS INTEGER) END AS active_day
    FROM (SELECT league_id, season, date, bool_or(stat_name = 'AB' AND value > 0) AS played FROM facts GROUP BY ALL)
) a ON a.league_id = f.league_id AND a.season = f.season AND a.date = f.date

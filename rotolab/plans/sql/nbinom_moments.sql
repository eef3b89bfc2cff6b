SELECT team_key, stat_name, count(value) AS n,
    CASE WHEN stat_name IN ('R', 'RBI', 'SB', 'TB', 'H', 'AB', 'OB', 'PA', 'W', 'SV', 'K', 'Runs Allowed', 'WH Allowed')
         THEN avg(value) ELSE -1 END AS mu,
    CASE WHEN stat_name IN ('R', 'RBI', 'SB', 'TB', 'H', 'AB', 'OB', 'PA', 'W', 'SV', 'K', 'Runs Allowed', 'WH Allowed')
         THEN CASE WHEN var_pop(value) > avg(value) THEN avg(value) * avg(value) / (var_pop(value) - avg(value)) END
         ELSE -1 END AS size
FROM facts GROUP BY team_key, stat_name

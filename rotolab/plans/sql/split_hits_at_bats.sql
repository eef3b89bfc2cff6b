SELECT team_key, date, CAST(NULL AS INTEGER) AS stat_id, 'H' AS stat_name, CAST(split_part(text, '/', 1) AS DOUBLE) AS value, manager, team_name
FROM good WHERE stat_name = 'AVG'
UNION ALL
SELECT team_key, date, CAST(NULL AS INTEGER), 'AB', CAST(split_part(text, '/', 2) AS DOUBLE), manager, team_name
FROM good WHERE stat_name = 'AVG'

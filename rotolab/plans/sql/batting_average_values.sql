SELECT team_key, date, stat_id, stat_name,
    round_even(CAST(split_part(text, '/', 1) AS DOUBLE) / CAST(split_part(text, '/', 2) AS DOUBLE), 5) AS value
FROM good WHERE stat_name = 'AVG' AND CAST(split_part(text, '/', 2) AS BIGINT) > 0

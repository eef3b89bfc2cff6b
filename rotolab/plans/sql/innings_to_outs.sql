SELECT team_key, date, CAST(text AS DOUBLE) AS ip_written,
    CAST(split_part(text, '.', 1) AS BIGINT) * 3 + coalesce(try_cast(nullif(split_part(text, '.', 2), '') AS BIGINT), 0) AS outs,
    CAST(split_part(text, '.', 1) AS DOUBLE)
        + CASE coalesce(try_cast(nullif(split_part(text, '.', 2), '') AS INTEGER), 0) WHEN 1 THEN 0.333 WHEN 2 THEN 0.667 ELSE 0.0 END AS ip_decimal
FROM good WHERE stat_name = 'IP'

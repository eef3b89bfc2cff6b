SELECT league_id, season, team_key,
    sum(value) FILTER (WHERE stat_name = 'R') AS r, sum(value) FILTER (WHERE stat_name = 'RBI') AS rbi,
    sum(value) FILTER (WHERE stat_name = 'SB') AS sb, sum(value) FILTER (WHERE stat_name = 'TB') AS tb,
    CASE WHEN sum(value) FILTER (WHERE stat_name = 'PA') <> 0
         THEN sum(value) FILTER (WHERE stat_name = 'OB') / sum(value) FILTER (WHERE stat_name = 'PA') END AS obp
FROM facts WHERE hit_pitch = 'hit' GROUP BY ALL

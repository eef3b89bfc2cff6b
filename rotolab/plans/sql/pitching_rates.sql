SELECT league_id, season, team_key,
    sum(value) FILTER (WHERE stat_name = 'W') AS w, sum(value) FILTER (WHERE stat_name = 'SV') AS sv,
    sum(value) FILTER (WHERE stat_name = 'K') AS k, sum(value) FILTER (WHERE stat_name = 'IP') AS ip,
    CASE WHEN sum(value) FILTER (WHERE stat_name = 'IP') <> 0
         THEN 9 * sum(value) FILTER (WHERE stat_name = 'Runs Allowed') / sum(value) FILTER (WHERE stat_name = 'IP') END AS era,
    CASE WHEN sum(value) FILTER (WHERE stat_name = 'IP') <> 0
         THEN sum(value) FILTER (WHERE stat_name = 'WH Allowed') / sum(value) FILTER (WHERE stat_name = 'IP') END AS whip
FROM facts WHERE hit_pitch = 'pitch' GROUP BY ALL

SELECT s.league_id, s.season, s.team_key, o.owner, s.r, s.rbi, s.sb, s.tb, s.obp, s.hit_points,
    s.w, s.sv, s.k, s.era, s.whip, s.pitch_points, s.points,
    CAST(rank() OVER (PARTITION BY s.league_id, s.season ORDER BY s.points DESC) AS INTEGER) AS place
FROM standings s LEFT JOIN owner_labels o ON o.team_key = s.team_key

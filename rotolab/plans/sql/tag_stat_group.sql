SELECT l.team_key, l.date, l.stat_name, l.value, c.hit_pitch
FROM latest l LEFT JOIN stat_catalog c ON c.stat_name = l.stat_name

SELECT league_id, season, team_key, category, value, points, n_ranked FROM category_scored

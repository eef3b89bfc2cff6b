, season_points AS (
    SELECT *,
        CAST(rank() OVER (PARTITION BY season, category ORDER BY k) AS DOUBLE)
            + (count(*) OVER (PARTITION BY season, category, k) - 1) / 2.0 AS season_points
    FROM category_long
),
season_table AS (
    PIVOT (SELECT league_id, season, team_key, category, season_points FROM season_points)
    ON category IN ('R', 'RBI', 'SB', 'TB', 'OBP', 'W', 'SV', 'K', 'ERA', 'WHIP')
    USING max(season_points) GROUP BY league_id, season, team_key
),
season_sums AS (
    SELECT *,
        coalesce(R, 0) + coalesce(RBI, 0) + coalesce(SB, 0) + coalesce(TB, 0) + coalesce(OBP, 0) AS hit_points,
        coalesce(W, 0) + coalesce(SV, 0) + coalesce(K, 0) + coalesce(ERA, 0) + coalesce(WHIP, 0) AS pitch_points
    FROM season_table
)
SELECT s.league_id, s.season, s.team_key, o.owner, s.R AS r, s.RBI AS rbi, s.SB AS sb, s.TB AS tb, s.OBP AS obp, hit_points,
    s.W AS w, s.SV AS sv, s.K AS k, s.ERA AS era, s.WHIP AS whip, pitch_points, hit_points + pitch_points AS points,
    CAST(rank() OVER (PARTITION BY s.season ORDER BY hit_points + pitch_points DESC) AS INTEGER) AS place
FROM season_sums s LEFT JOIN owner_labels o ON o.team_key = s.team_key

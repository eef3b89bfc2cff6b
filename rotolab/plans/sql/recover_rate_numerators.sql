SELECT team_key, date, round_even(era / 9.0 * ip_dec, 0) AS runs_allowed, round_even(whip * ip_dec, 0) AS wh_allowed
FROM team_day WHERE ip_dec > 0 AND era IS NOT NULL AND whip IS NOT NULL

SELECT team_key, date, obp, td_h AS h, td_ab AS ab FROM obpa WHERE obp <> 0 AND pa_v IS NULL

SELECT team_key, date, stat_name, start_date, end_date, day_of_season, days_till_end FROM facts

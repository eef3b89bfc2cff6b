SELECT team_key, date, obp, CAST(ob_v AS BIGINT) AS ob, CAST(pa_v AS BIGINT) AS pa FROM obpa

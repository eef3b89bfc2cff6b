SELECT team_key, stat_name, count(*) AS n, avg(value) AS rate,
    sum(CASE WHEN value = 0 THEN 0 ELSE value * ln(r) END - r - lgamma(value + 1)) AS loglik
FROM (SELECT *, avg(value) OVER (PARTITION BY team_key, stat_name) AS r FROM facts WHERE stat_name IN ('W', 'SV'))
GROUP BY team_key, stat_name

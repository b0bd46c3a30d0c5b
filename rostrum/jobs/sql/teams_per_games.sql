SELECT games, count(DISTINCT team) AS team_count
FROM clean
GROUP BY ALL

SELECT name, count(games) AS games_count
FROM clean
GROUP BY ALL

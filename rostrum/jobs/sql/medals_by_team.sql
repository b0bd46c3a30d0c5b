SELECT team, count(medal) AS medal_count
FROM clean
GROUP BY ALL

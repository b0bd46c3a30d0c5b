SELECT team, count(medal) AS medal_count
FROM clean
GROUP BY ALL
ORDER BY medal_count DESC, team NULLS FIRST
LIMIT 10

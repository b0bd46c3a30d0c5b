SELECT name, count(DISTINCT id) AS count
FROM clean
GROUP BY ALL

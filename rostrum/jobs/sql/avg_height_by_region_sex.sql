SELECT region, sex, avg(height) AS avg_height
FROM clean
GROUP BY ALL

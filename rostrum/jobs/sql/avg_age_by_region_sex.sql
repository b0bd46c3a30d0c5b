SELECT region, sex, avg(age) AS avg_age
FROM clean
GROUP BY ALL

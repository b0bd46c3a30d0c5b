SELECT region, sex, avg(weight) AS avg_weight
FROM clean
GROUP BY ALL

SELECT noc, region, avg(age) AS avg_age, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM clean
GROUP BY ALL

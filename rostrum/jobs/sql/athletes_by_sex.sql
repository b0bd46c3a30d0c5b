SELECT sex, count(DISTINCT id) AS gender_count
FROM clean
GROUP BY ALL

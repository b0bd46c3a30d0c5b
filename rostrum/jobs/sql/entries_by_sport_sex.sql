SELECT sport, sex, count(sex) AS gender_count
FROM clean
GROUP BY ALL

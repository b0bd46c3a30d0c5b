SELECT sport, min(year) AS min_year, max(year) AS max_year, min(age) AS min_age, max(age) AS max_age
FROM clean
GROUP BY ALL

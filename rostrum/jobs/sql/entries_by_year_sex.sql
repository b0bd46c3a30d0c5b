SELECT year, sex, count(sex) AS gender_yearly_count
FROM clean
GROUP BY ALL

SELECT measure, sex, floor(value / 5) * 5 AS bin_start, count(*) AS count
FROM (SELECT sex, age::DOUBLE AS age, height, weight FROM clean)
UNPIVOT (value FOR measure IN (age, height, weight))
GROUP BY ALL

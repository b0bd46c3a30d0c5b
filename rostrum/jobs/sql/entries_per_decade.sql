SELECT season, floor(year / 10) * 10 AS bin_start, count(*) AS count
FROM clean
WHERE year IS NOT NULL
GROUP BY ALL

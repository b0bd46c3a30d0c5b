SELECT year, season, count(DISTINCT sport) AS sports_yearly_count
FROM clean
GROUP BY ALL

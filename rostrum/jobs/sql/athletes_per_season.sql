SELECT year, season, count(DISTINCT id) AS athlete_yearly_count
FROM clean
GROUP BY ALL

SELECT team, count(DISTINCT noc) AS n_values FROM athlete_events GROUP BY ALL HAVING n_values > 1

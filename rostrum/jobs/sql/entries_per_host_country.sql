SELECT country, count(*) AS n_entries
FROM clean
GROUP BY ALL

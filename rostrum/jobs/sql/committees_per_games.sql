SELECT games, count(DISTINCT noc) AS n_committees
FROM clean
GROUP BY ALL

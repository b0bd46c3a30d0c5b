SELECT games, count(DISTINCT event) AS event_count
FROM clean
GROUP BY ALL

SELECT event, count(*) AS count
FROM clean
GROUP BY ALL

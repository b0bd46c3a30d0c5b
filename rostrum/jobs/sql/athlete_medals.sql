SELECT name, medal, count(*) AS medal_count
FROM clean
WHERE medal IS NOT NULL
GROUP BY ALL

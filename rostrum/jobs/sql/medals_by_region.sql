SELECT
    region,
    count(*) FILTER (medal = 'Gold') AS gold,
    count(*) FILTER (medal = 'Silver') AS silver,
    count(*) FILTER (medal = 'Bronze') AS bronze
FROM clean
WHERE medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY ALL

SELECT
    games,
    noc,
    count(*) FILTER (medal = 'Gold') AS gold,
    count(*) FILTER (medal = 'Silver') AS silver,
    count(*) FILTER (medal = 'Bronze') AS bronze,
    count(*) AS total,
    rank() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC)::INTEGER AS place
FROM (SELECT DISTINCT games, event, team, noc, medal FROM athlete_events)
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND games IS NOT NULL AND noc IS NOT NULL
GROUP BY games, noc

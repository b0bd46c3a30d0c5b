SELECT
    games,
    event,
    count(DISTINCT (team, noc)) FILTER (medal = 'Gold') AS gold,
    count(DISTINCT (team, noc)) FILTER (medal = 'Silver') AS silver,
    count(DISTINCT (team, noc)) FILTER (medal = 'Bronze') AS bronze,
    count(DISTINCT id) AS n_entrants
FROM athlete_events
WHERE games IS NOT NULL AND event IS NOT NULL
GROUP BY games, event
HAVING [gold, silver, bronze] NOT IN ([1, 1, 1], [1, 1, 2])

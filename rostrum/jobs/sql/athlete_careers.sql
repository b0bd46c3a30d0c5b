SELECT
    id,
    first(name ORDER BY year DESC NULLS LAST, name) FILTER (name IS NOT NULL) AS latest_name,
    first(noc ORDER BY year DESC NULLS LAST, noc) FILTER (noc IS NOT NULL) AS latest_noc,
    min(year) AS first_year,
    max(year) AS last_year,
    count(DISTINCT games) AS n_games,
    count(DISTINCT sport) AS n_sports,
    count(DISTINCT noc) AS n_committees,
    count(DISTINCT (games, event)) FILTER (medal = 'Gold') AS gold,
    count(DISTINCT (games, event)) FILTER (medal = 'Silver') AS silver,
    count(DISTINCT (games, event)) FILTER (medal = 'Bronze') AS bronze
FROM athlete_events
WHERE id IS NOT NULL
GROUP BY id

SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(sex, '') AS sex,
    nullif(team, '') AS team,
    nullif(noc, '') AS noc,
    nullif(region, '') AS region,
    nullif(games, '') AS games,
    nullif(season, '') AS season,
    nullif(sport, '') AS sport,
    nullif(event, '') AS event,
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(medal, '') AS medal,
    nullif(notes, '') AS notes
)
FROM clean

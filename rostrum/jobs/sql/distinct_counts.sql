SELECT count(DISTINCT COLUMNS(*))
FROM (
    SELECT
        id AS ids, name AS names, sex, team AS teams, noc AS nocs, region AS regions,
        sport AS sports, event AS events, games, city AS cities, country AS countries,
        year AS years, season, medal AS medals
    FROM clean
)

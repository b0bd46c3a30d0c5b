WITH main_cities AS (
    SELECT games, city AS main_city
    FROM unique_entries
    WHERE city IS NOT NULL
    GROUP BY games, city
    QUALIFY row_number() OVER (PARTITION BY games ORDER BY count(*) DESC, city) = 1
)
SELECT
    games,
    main_city,
    (SELECT min(if(country = 'Yugoslavia', 'Serbia', country)) FROM host_cities h
     WHERE h.city = main_city) AS host_country,
    count(*) AS n_entries,
    count(DISTINCT id) AS n_athletes,
    count(DISTINCT noc) AS n_committees,
    count(DISTINCT team) AS n_teams,
    count(DISTINCT sport) AS n_sports,
    count(DISTINCT event) AS n_events,
    count(*) FILTER (won) AS n_medals
FROM unique_entries
LEFT JOIN main_cities USING (games)
WHERE games IS NOT NULL
GROUP BY games, main_city

SELECT
    id,
    games,
    event,
    count(*) AS n_rows,
    count(DISTINCT e) AS n_versions,
    concat_ws(
        ',',
        if(count(DISTINCT [name]) > 1, 'name', NULL),
        if(count(DISTINCT [sex]) > 1, 'sex', NULL),
        if(count(DISTINCT [age]) > 1, 'age', NULL),
        if(count(DISTINCT [height]) > 1, 'height', NULL),
        if(count(DISTINCT [weight]) > 1, 'weight', NULL),
        if(count(DISTINCT [team]) > 1, 'team', NULL),
        if(count(DISTINCT [noc]) > 1, 'noc', NULL),
        if(count(DISTINCT [year]) > 1, 'year', NULL),
        if(count(DISTINCT [season]) > 1, 'season', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [sport]) > 1, 'sport', NULL),
        if(count(DISTINCT [medal]) > 1, 'medal', NULL)
    ) AS differing_columns
FROM athlete_events e
WHERE id IS NOT NULL AND games IS NOT NULL AND event IS NOT NULL
GROUP BY id, games, event
HAVING n_versions > 1

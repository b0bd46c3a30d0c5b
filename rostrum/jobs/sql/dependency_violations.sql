SELECT * FROM (
    SELECT 'games_city' AS dependency, games AS key_value, count(DISTINCT city) AS n_values
    FROM athlete_events GROUP BY games
    UNION ALL SELECT 'name_id', name, count(DISTINCT id) FROM athlete_events GROUP BY name
    UNION ALL SELECT 'id_name', id::VARCHAR, count(DISTINCT name) FROM athlete_events GROUP BY id
    UNION ALL SELECT 'id_sex', id::VARCHAR, count(DISTINCT sex) FROM athlete_events GROUP BY id
)
WHERE n_values > 1

SELECT 'athlete_events' AS table_name, 15 AS n_columns, count(*) AS n_rows FROM athlete_events
UNION ALL SELECT 'noc_regions', 3, count(*) FROM noc_regions
UNION ALL SELECT 'host_cities', 8, count(*) FROM host_cities
UNION ALL SELECT 'host_countries', 2, count(*) FROM host_countries
UNION ALL SELECT 'joined', 18, count(*) FROM joined
UNION ALL SELECT 'conformed', 18, count(*) FROM conformed
UNION ALL SELECT 'distinct', 18, count(*) FROM deduplicated

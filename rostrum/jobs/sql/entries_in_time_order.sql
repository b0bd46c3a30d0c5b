SELECT DISTINCT * FROM athlete_events ORDER BY year NULLS FIRST

SELECT DISTINCT * FROM athlete_events

SELECT count(*) AS count FROM athlete_events

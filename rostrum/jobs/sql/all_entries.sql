SELECT * FROM athlete_events

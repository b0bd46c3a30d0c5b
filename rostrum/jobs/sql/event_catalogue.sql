SELECT DISTINCT sport, event FROM athlete_events

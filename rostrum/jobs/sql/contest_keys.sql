SELECT DISTINCT games, event, games || ': ' || event AS contest FROM athlete_events

SELECT DISTINCT id, noc FROM athlete_events WHERE id IS NOT NULL AND noc IS NOT NULL

SELECT id AS athlete_id, name AS athlete, noc AS committee, games AS edition, event
FROM athlete_events

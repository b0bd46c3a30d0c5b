SELECT *, id || '_' || noc AS id_noc FROM athlete_events

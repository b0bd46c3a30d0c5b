SELECT city FROM athlete_events GROUP BY ALL

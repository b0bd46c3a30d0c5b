SELECT
    season,
    year,
    count(DISTINCT id) AS n_athletes,
    count(DISTINCT id) FILTER (year = first_year) AS n_debutants,
    count(DISTINCT id) FILTER (year < last_year) AS n_returned,
    n_returned / n_athletes AS return_rate
FROM athlete_events
JOIN (
    SELECT id, season, min(year) AS first_year, max(year) AS last_year
    FROM athlete_events
    GROUP BY ALL
) USING (id, season)
WHERE year IS NOT NULL AND season IN ('Summer', 'Winter')
GROUP BY season, year

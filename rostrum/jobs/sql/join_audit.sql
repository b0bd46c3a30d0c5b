SELECT
    'noc_regions' AS lookup_name,
    (SELECT count(*) FROM athlete_events) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (l.noc IS NULL) AS unmatched_rows
FROM athlete_events e
LEFT JOIN noc_regions l ON l.noc = e.noc
UNION ALL
SELECT
    'host_cities' AS lookup_name,
    (SELECT count(*) FROM athlete_events) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (l.city IS NULL) AS unmatched_rows
FROM athlete_events e
LEFT JOIN host_cities l ON l.city = e.city
UNION ALL
SELECT
    'host_countries' AS lookup_name,
    (SELECT count(*) FROM athlete_events) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (l.city IS NULL) AS unmatched_rows
FROM athlete_events e
LEFT JOIN host_countries l ON l.city = e.city

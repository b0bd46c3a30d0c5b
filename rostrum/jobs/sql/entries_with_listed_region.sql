SELECT e.noc, e.* EXCLUDE (noc), r.region, r.notes
FROM athlete_events e
LEFT JOIN noc_regions r ON r.noc = e.noc

SELECT e.city, e.noc, e.* EXCLUDE (city, noc), r.region, h.continent
FROM athlete_events e
LEFT JOIN noc_regions r ON r.noc = e.noc
LEFT JOIN (SELECT DISTINCT city, continent FROM host_cities WHERE continent IS NOT NULL) h
    ON h.city = e.city

SELECT 'unlisted_noc' AS problem, noc AS key_value, count(*) AS n_entries
FROM athlete_events ANTI JOIN noc_regions USING (noc)
GROUP BY noc
UNION ALL
SELECT 'city_without_country', city, count(*)
FROM athlete_events ANTI JOIN host_countries USING (city)
GROUP BY city
UNION ALL
SELECT DISTINCT 'unused_noc', noc, 0 FROM noc_regions ANTI JOIN athlete_events USING (noc)
UNION ALL
SELECT DISTINCT 'unused_city', city, 0 FROM host_cities ANTI JOIN athlete_events USING (city)

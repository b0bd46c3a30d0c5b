SELECT e.* REPLACE (
    a.whole AS age, h.number AS height, w.number AS weight,
    nullif(e.region, 'NA') AS region, nullif(e.medal, 'NA') AS medal
)
FROM (SELECT DISTINCT * FROM conformed_additions) e
LEFT JOIN readings a ON a.text = e.age
LEFT JOIN readings h ON h.text = e.height
LEFT JOIN readings w ON w.text = e.weight

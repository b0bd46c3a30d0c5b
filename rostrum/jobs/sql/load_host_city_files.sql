SELECT
    file_name,
    f[1] AS city,
    f[2] AS country,
    f[3] AS continent,
    f[4] AS summer,
    f[5] AS winter,
    try_cast(f[6] AS INTEGER) AS year,
    f[7] AS opening_ceremony,
    f[8] AS closing_ceremony
FROM delivered_records
WHERE list_kind = 'hosts' AND len(f) = 8
    AND (f[6] IS NULL OR f[6] SIMILAR TO '[+-]?[0-9]+' AND try_cast(f[6] AS INTEGER) IS NOT NULL)

WITH entries AS (
    SELECT DISTINCT
        try_cast(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS sex, f[4] AS age, f[5] AS height,
        f[6] AS weight, f[7] AS team, f[8] AS noc, f[9] AS games, try_cast(f[10] AS INTEGER) AS year,
        f[11] AS season, f[12] AS city, f[13] AS sport, f[14] AS event, f[15] AS medal
    FROM entry_records
    WHERE has_width AND has_numbers
),
committees AS (
    SELECT * FROM (
        SELECT f[1] AS noc, f[2] AS region, f[3] AS notes, file_name, record_no
        FROM delivered_records
        WHERE list_kind = 'regions' AND len(f) = 3
        UNION ALL BY NAME
        SELECT * FROM noc_regions
    )
    QUALIFY row_number() OVER (
        PARTITION BY noc ORDER BY file_name DESC NULLS LAST, record_no DESC
    ) = 1
),
countries AS (
    SELECT DISTINCT city, coalesce(MAP {'Yugoslavia': 'Serbia'}[country], country) AS country
    FROM (
        SELECT city, country FROM host_cities
        UNION ALL
        SELECT f[1], f[2] FROM delivered_records
        WHERE list_kind = 'hosts' AND len(f) = 8
            AND (f[6] IS NULL OR f[6] SIMILAR TO '[+-]?[0-9]+' AND try_cast(f[6] AS INT) IS NOT NULL)
    )
    WHERE country IS NOT NULL
)
SELECT
    id,
    name,
    sex,
    if(age SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(age AS INTEGER), NULL) AS age,
    if(
        COLUMNS('^(height|weight)$') SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
        AND isfinite(try_cast(COLUMNS('^(height|weight)$') AS DOUBLE)),
        try_cast(COLUMNS('^(height|weight)$') AS DOUBLE),
        NULL
    ) AS '\1',
    team,
    noc,
    coalesce(
        MAP {'SGP': 'Singapore'}[noc],
        MAP {'USA': 'United States', 'UK': 'United Kingdom'}[region],
        MAP {'Tuvalu': 'Tuvalu'}[team],
        nullif(region, 'NA')
    ) AS region,
    games, year, season, sport, event, city, country, nullif(medal, 'NA') AS medal, notes
FROM entries
LEFT JOIN committees USING (noc)
LEFT JOIN countries USING (city)

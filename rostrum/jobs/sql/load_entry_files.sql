SELECT
    file_name,
    try_cast(f[1] AS BIGINT) AS id,
    f[2] AS name,
    f[3] AS sex,
    f[4] AS age,
    f[5] AS height,
    f[6] AS weight,
    f[7] AS team,
    f[8] AS noc,
    f[9] AS games,
    try_cast(f[10] AS INTEGER) AS year,
    f[11] AS season,
    f[12] AS city,
    f[13] AS sport,
    f[14] AS event,
    f[15] AS medal
FROM entry_records
WHERE has_width AND has_numbers

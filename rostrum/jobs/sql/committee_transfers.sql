WITH memberships AS (
    SELECT DISTINCT
        id,
        try_cast(games[:4] AS INTEGER) AS held,
        translate(trim(noc, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM athlete_events
    WHERE id IS NOT NULL AND code NOT IN ('', 'NA') AND games SIMILAR TO '[0-9]{4} (Summer|Winter)'
),
turns AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY held) AS turn FROM memberships
),
regions AS (
    SELECT noc, region FROM noc_regions WHERE noc <> 'SGP' AND region NOT IN ('', 'NA')
    UNION ALL
    SELECT 'SGP', 'Singapore'
)
SELECT
    a.code AS from_noc,
    b.code AS to_noc,
    count(DISTINCT a.id) AS n_athletes,
    min(b.held) AS first_year,
    max(b.held) AS last_year,
    coalesce(bool_or(ra.region = rb.region), false) AS same_region
FROM turns a
JOIN turns b ON b.id = a.id AND b.turn = a.turn + 1
ANTI JOIN turns stays ON (stays.id, stays.turn, stays.code) = (a.id, b.turn, a.code)
ANTI JOIN turns had ON (had.id, had.turn, had.code) = (a.id, a.turn, b.code)
LEFT JOIN regions ra ON ra.noc = a.code
LEFT JOIN regions rb ON rb.noc = b.code
GROUP BY a.code, b.code

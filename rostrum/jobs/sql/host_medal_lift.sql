WITH medal_entries AS (
    SELECT year::BIGINT AS year, season, region
    FROM clean
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
)
SELECT
    year,
    season,
    country,
    (SELECT avg((m.region IS NOT DISTINCT FROM h.country)::INTEGER) FROM medal_entries m
     WHERE m.year + 4 = h.year AND m.season = h.season) AS share_before,
    (SELECT avg((m.region IS NOT DISTINCT FROM h.country)::INTEGER) FROM medal_entries m
     WHERE m.year = h.year AND m.season = h.season) AS share_hosting,
    (SELECT avg((m.region IS NOT DISTINCT FROM h.country)::INTEGER) FROM medal_entries m
     WHERE m.year - 4 = h.year AND m.season = h.season) AS share_after
FROM (SELECT DISTINCT year, season, country FROM clean) h
WHERE year IS NOT NULL AND season IS NOT NULL AND country IS NOT NULL

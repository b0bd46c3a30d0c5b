WITH shares AS (
    SELECT
        season,
        year,
        count(DISTINCT id) FILTER (sex = 'F') AS female_athletes,
        count(DISTINCT id) FILTER (sex = 'M') AS male_athletes,
        female_athletes / (female_athletes + male_athletes) AS female_share
    FROM athlete_events
    WHERE id IS NOT NULL AND year IS NOT NULL
        AND season IN ('Summer', 'Winter') AND sex IN ('F', 'M')
    GROUP BY season, year
)
SELECT
    *,
    lag(year) OVER editions AS previous_year,
    female_share - lag(female_share) OVER editions AS share_change
FROM shares
WINDOW editions AS (PARTITION BY season ORDER BY year)

WITH athletes AS (
    SELECT
        sport,
        id,
        min(name) AS name,
        count(DISTINCT (games, event, medal)) AS medals,
        count(DISTINCT (games, event)) FILTER (medal = 'Gold') AS gold
    FROM athlete_events
    WHERE medal IN ('Gold', 'Silver', 'Bronze') AND sport IS NOT NULL AND id IS NOT NULL
    GROUP BY sport, id
)
SELECT
    sport,
    row_number() OVER (PARTITION BY sport ORDER BY medals DESC, gold DESC, id)::INTEGER AS place,
    * EXCLUDE (sport)
FROM athletes
QUALIFY place <= 3

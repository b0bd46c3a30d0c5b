WITH awards AS (
    SELECT 'old' AS version, games, event, team, noc, medal FROM athlete_events
    UNION
    SELECT 'new', games, event, team, noc, medal
    FROM athlete_events ANTI JOIN latest_messages USING (id, games, event)
    UNION
    SELECT 'new', games, event, team, noc, medal FROM latest_messages WHERE change_kind <> 'withdraw'
),
standings AS (
    SELECT
        version,
        games,
        noc,
        count(*) FILTER (medal = 'Gold') AS gold,
        count(*) FILTER (medal = 'Silver') AS silver,
        count(*) FILTER (medal = 'Bronze') AS bronze,
        rank() OVER (
            PARTITION BY version, games ORDER BY gold DESC, silver DESC, bronze DESC
        )::INTEGER AS place
    FROM awards
    WHERE medal IN ('Gold', 'Silver', 'Bronze') AND games IS NOT NULL AND noc IS NOT NULL
    GROUP BY version, games, noc
)
SELECT
    games,
    noc,
    CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.gold AS old_gold, o.silver AS old_silver, o.bronze AS old_bronze, o.place AS old_place,
    n.gold AS new_gold, n.silver AS new_silver, n.bronze AS new_bronze, n.place AS new_place
FROM (SELECT * FROM standings WHERE version = 'old') o
FULL JOIN (SELECT * FROM standings WHERE version = 'new') n USING (games, noc)
WHERE [o.gold, o.silver, o.bronze, o.place] IS DISTINCT FROM [n.gold, n.silver, n.bronze, n.place]

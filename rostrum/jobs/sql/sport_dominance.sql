WITH hauls AS (
    SELECT sport, noc, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sport) AS share
    FROM (SELECT DISTINCT sport, games, event, team, noc, medal FROM athlete_events)
    WHERE medal IN ('Gold', 'Silver', 'Bronze') AND sport IS NOT NULL AND noc IS NOT NULL
    GROUP BY sport, noc
)
SELECT
    sport,
    sum(n)::BIGINT AS n_awards,
    count(*) AS n_committees,
    first(noc ORDER BY n DESC, noc) AS leader_noc,
    max(share) AS leader_share,
    sum(share * share) AS concentration
FROM hauls
GROUP BY sport

SELECT
    team,
    count(*) AS n_entries,
    count(*) FILTER (medal = 'Gold') AS gold,
    count(*) FILTER (medal = 'Silver') AS silver,
    count(*) FILTER (medal = 'Bronze') AS bronze,
    count(*) FILTER (medal <> 'NA') AS medal_count
FROM unique_entries
GROUP BY ALL

SELECT
    noc,
    count(*) AS n_entries,
    count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS n_medals,
    n_medals / n_entries AS medal_rate
FROM clean
GROUP BY noc

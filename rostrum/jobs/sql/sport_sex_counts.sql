SELECT
    sport,
    count(DISTINCT (id, name)) FILTER (sex = 'M') AS male_count,
    count(DISTINCT (id, name)) FILTER (sex = 'F') AS female_count
FROM clean
GROUP BY sport

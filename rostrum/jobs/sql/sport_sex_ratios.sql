SELECT
    sport,
    count(DISTINCT (id, name)) FILTER (sex = 'M') AS male_count,
    count(DISTINCT (id, name)) FILTER (sex = 'F') AS female_count,
    female_count / nullif(male_count, 0) AS female_male_ratio,
    male_count / nullif(female_count, 0) AS male_female_ratio
FROM clean
GROUP BY sport

SELECT
    col_name,
    count(value) AS count,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min,
    max(value) AS max
FROM (VALUES ('year', 1), ('age', 2), ('height', 3), ('weight', 4)) AS numbers (col_name, position)
LEFT JOIN (
    SELECT unnest([1, 2, 3, 4]) AS position, unnest([year, age, height, weight]) AS value FROM clean
) USING (position)
GROUP BY ALL

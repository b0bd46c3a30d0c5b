WITH quartiles AS (
    SELECT
        sport,
        sex,
        measure,
        list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
        list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
    FROM measure_values
    GROUP BY sport, sex, measure
)
SELECT v.id, v.games, v.event, v.sport, v.sex, v.measure, v.value AS measure_value, q1, q3
FROM measure_values v
JOIN quartiles q
    ON q.sport IS NOT DISTINCT FROM v.sport
    AND q.sex IS NOT DISTINCT FROM v.sex
    AND q.measure = v.measure
WHERE v.value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)

SELECT
    sport,
    sex,
    measure,
    count(*) AS n_entries,
    10 * regr_slope(value, year) AS slope_per_decade,
    avg(value) + regr_slope(value, year) * (2000 - avg(year)) AS fitted_2000
FROM measure_values
WHERE sport IS NOT NULL AND sex IN ('F', 'M') AND year IS NOT NULL
GROUP BY sport, sex, measure
HAVING count(DISTINCT year) > 1

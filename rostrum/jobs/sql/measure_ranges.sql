SELECT
    min(year) AS min_year, max(year) AS max_year,
    min(age) AS min_age, max(age) AS max_age,
    min(height) AS min_height, max(height) AS max_height,
    min(weight) AS min_weight, max(weight) AS max_weight
FROM clean

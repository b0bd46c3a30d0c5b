SELECT *, count(*) AS n_rows
FROM (
    SELECT 'region' AS col_name, region AS old_value, new_region AS new_value FROM renamed
    UNION ALL
    SELECT 'country', country, new_country FROM renamed
)
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL

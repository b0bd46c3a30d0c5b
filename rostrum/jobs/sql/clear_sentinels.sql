SELECT
    stage,
    col_name,
    count(present) AS n_rows,
    count(present) FILTER (value = 'NA') AS n_cleared,
    count(present) FILTER (value = 'NA' OR value IS NULL) AS n_null
FROM (
    SELECT stage, present, unnest(['medal', 'region']) AS col_name, unnest([medal, region]) AS value
    FROM both_stages
)
GROUP BY ALL

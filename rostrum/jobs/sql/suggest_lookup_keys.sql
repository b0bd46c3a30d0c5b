WITH usage AS (
    SELECT * FROM (
        SELECT
            'noc' AS col_name, noc AS key_value, team AS witness,
            noc IN (SELECT noc FROM noc_regions) AS is_listed
        FROM athlete_events
        UNION ALL
        SELECT 'city', city, games, city IN (SELECT city FROM host_cities) FROM athlete_events
    )
    WHERE key_value NOT IN ('', 'NA')
),
favourites AS (
    SELECT col_name, witness, key_value AS suggestion
    FROM usage
    WHERE is_listed AND witness NOT IN ('', 'NA')
    GROUP BY col_name, witness, key_value
    QUALIFY row_number() OVER (PARTITION BY col_name, witness ORDER BY count(*) DESC, key_value) = 1
)
SELECT
    col_name,
    key_value,
    suggestion,
    count(suggestion) AS n_votes,
    n_votes / nullif(sum(n_votes) OVER (PARTITION BY col_name, key_value), 0) AS vote_share
FROM usage
LEFT JOIN favourites USING (col_name, witness)
WHERE NOT is_listed
GROUP BY col_name, key_value, suggestion
QUALIFY row_number() OVER (PARTITION BY col_name, key_value ORDER BY n_votes DESC, suggestion) = 1

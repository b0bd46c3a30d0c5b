WITH pairs AS (
    SELECT
        sex,
        sport,
        unnest(['age', 'age', 'height']) AS measure_a,
        unnest(['height', 'weight', 'weight']) AS measure_b,
        unnest([age::DOUBLE, age::DOUBLE, height]) AS a,
        unnest([height, weight, weight]) AS b
    FROM (
        SELECT * FROM unique_entries WHERE sport IS NOT NULL
        UNION ALL
        SELECT * REPLACE (NULL AS sport) FROM unique_entries
    )
    WHERE sex IN ('M', 'F')
),
-- A value's rank from below less its rank from above is its mean rank, doubled and shifted.
ranked AS (
    SELECT
        *,
        rank() OVER (peers ORDER BY a) - rank() OVER (peers ORDER BY a DESC) AS a_rank,
        rank() OVER (peers ORDER BY b) - rank() OVER (peers ORDER BY b DESC) AS b_rank
    FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW peers AS (PARTITION BY sex, sport, measure_a, measure_b)
)
SELECT
    sex,
    sport,
    measure_a,
    measure_b,
    count(*) AS n_entries,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
    if(min(a) < max(a) AND min(b) < max(b), corr(a_rank, b_rank), NULL) AS spearman
FROM ranked
GROUP BY sex, sport, measure_a, measure_b

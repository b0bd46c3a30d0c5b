SELECT
    stage,
    col_name,
    count(present) AS n_rows,
    count(present) FILTER (value IS NULL) AS n_null,
    count(present) FILTER (value = '') AS n_empty,
    count(present) FILTER (value = 'NA') AS n_na,
    count(DISTINCT value) FILTER (value NOT IN ('', 'NA')) AS n_distinct
FROM (SELECT COLUMNS(*)::VARCHAR FROM both_stages)
UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(* EXCLUDE (stage, present))))
GROUP BY ALL

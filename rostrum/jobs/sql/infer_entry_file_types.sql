WITH cells AS (
    SELECT
        field_no,
        CASE
            WHEN value IS NULL THEN 'empty'
            WHEN value = 'NA' THEN 'na'
            WHEN value SIMILAR TO '[+-]?[0-9]+' AND try_cast(value AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN value SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN 'decimal'
            ELSE 'text'
        END AS kind,
        try_cast(value AS INTEGER) IS NULL AS is_wide
    FROM (
        SELECT generate_subscripts(f, 1) AS field_no, unnest(f) AS value
        FROM entry_records
        WHERE has_width
    )
)
SELECT
    field_no::INTEGER AS field_no,
    CASE
        WHEN bool_or(kind IN ('na', 'text')) THEN 'string'
        WHEN bool_or(kind = 'decimal') THEN 'double'
        WHEN bool_or(kind = 'integer' AND is_wide) THEN 'bigint'
        WHEN bool_or(kind = 'integer') THEN 'int'
        ELSE 'string'
    END AS data_type,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'na') AS n_na,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text
FROM range(1, 16) AS fields (field_no)
LEFT JOIN cells USING (field_no)
GROUP BY field_no

WITH loose AS (
    SELECT
        text,
        number,
        regexp_extract(lower(text), '[a-z]+') AS unit,
        coalesce(
            number,
            list_avg([n::DOUBLE FOR n IN regexp_extract_all(replace(text, ',', '.'), '[0-9.]+')])
        ) AS x
    FROM (
        SELECT * FROM readings
        WHERE number IS NOT NULL OR lower(text) SIMILAR TO
            ' *[0-9]+([.,][0-9]+)?( *- *[0-9]+([.,][0-9]+)?)? *(mm|cm|m|kg|years)? *'
    )
),
possible AS (
    SELECT
        text,
        number,
        if(unit IN ('', 'years') AND x BETWEEN 5 AND 110, floor(x), NULL)::INTEGER AS as_age,
        coalesce(
            [v FOR v IN [x * MAP {'': 1, 'cm': 1, 'm': 100, 'mm': 0.1}[unit]::DOUBLE]
                IF v BETWEEN 50 AND 275][1],
            [v FOR v IN [x * 100, x / 10] IF unit = '' AND v BETWEEN 120 AND 230][1]
        ) AS as_height,
        coalesce(
            if(unit IN ('', 'kg') AND x BETWEEN 15 AND 300, x, NULL),
            if(unit = '' AND x / 10 BETWEEN 25 AND 220, x / 10, NULL)
        ) AS as_weight
    FROM loose
)
SELECT
    e.* REPLACE (a.as_age AS age, h.as_height AS height, w.as_weight AS weight),
    concat_ws(
        ',',
        if(a.as_age <> coalesce(a.number, 0), 'age', NULL),
        if(h.as_height <> coalesce(h.number, 0), 'height', NULL),
        if(w.as_weight <> coalesce(w.number, 0), 'weight', NULL)
    ) AS repaired,
    concat_ws(
        ',',
        if(a.as_age IS NULL AND e.age NOT IN ('', 'NA'), 'age', NULL),
        if(h.as_height IS NULL AND e.height NOT IN ('', 'NA'), 'height', NULL),
        if(w.as_weight IS NULL AND e.weight NOT IN ('', 'NA'), 'weight', NULL)
    ) AS discarded,
    concat_ws(
        ',',
        if(a.as_age NOT BETWEEN 10 AND 80, 'age', NULL),
        if(h.as_height NOT BETWEEN 120 AND 230, 'height', NULL),
        if(w.as_weight NOT BETWEEN 25 AND 220, 'weight', NULL)
    ) AS unusual
FROM athlete_events e
LEFT JOIN possible a ON a.text = e.age
LEFT JOIN possible h ON h.text = e.height
LEFT JOIN possible w ON w.text = e.weight

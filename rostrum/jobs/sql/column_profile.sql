WITH counted AS (
    SELECT
        'athlete_events' AS table_name,
        [
            'id', 'name', 'sex', 'age', 'height', 'weight', 'team', 'noc', 'games', 'year',
            'season', 'city', 'sport', 'event', 'medal'
        ] AS names,
        (SELECT count(*) FROM athlete_events) AS n_rows,
        list_value(*COLUMNS(*)) AS filled
    FROM (SELECT count(COLUMNS(*)) FROM athlete_events)
    UNION ALL
    SELECT
        'noc_regions' AS table_name,
        [
            'noc', 'region', 'notes'
        ] AS names,
        (SELECT count(*) FROM noc_regions) AS n_rows,
        list_value(*COLUMNS(*)) AS filled
    FROM (SELECT count(COLUMNS(*)) FROM noc_regions)
    UNION ALL
    SELECT
        'host_cities' AS table_name,
        [
            'city', 'country', 'continent', 'summer', 'winter', 'year', 'opening_ceremony',
            'closing_ceremony'
        ] AS names,
        (SELECT count(*) FROM host_cities) AS n_rows,
        list_value(*COLUMNS(*)) AS filled
    FROM (SELECT count(COLUMNS(*)) FROM host_cities)
)
SELECT
    table_name,
    names[position] AS col_name,
    position::INTEGER AS col_no,
    CASE names[position] WHEN 'id' THEN 'bigint' WHEN 'year' THEN 'int' ELSE 'string' END
        AS data_type,
    n_rows,
    filled[position] AS non_null
FROM (SELECT *, generate_subscripts(names, 1) AS position FROM counted)

WITH validated AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(id IS NOT NULL, NULL, 'id'),
            if(sex IN ('M', 'F'), NULL, 'sex'),
            if(
                (coalesce(age, '') IN ('', 'NA')
                    OR age SIMILAR TO ' *[+-]?[0-9]+ *' AND try_cast(age AS INTEGER) IS NOT NULL)
                AND coalesce(height, '') SIMILAR TO '|NA| *[+-]?[0-9]+(\.[0-9]+)? *'
                AND coalesce(weight, '') SIMILAR TO '|NA| *[+-]?[0-9]+(\.[0-9]+)? *',
                NULL,
                'measure'
            ),
            if(games = year || ' ' || season, NULL, 'games'),
            if(coalesce(medal, 'NA') IN ('NA', 'Gold', 'Silver', 'Bronze'), NULL, 'medal'),
            if(noc IN (SELECT noc FROM noc_regions), NULL, 'noc'),
            if(city IN (SELECT city FROM host_cities), NULL, 'city')
        ) AS failed_rules
    FROM athlete_events
)
SELECT * FROM validated WHERE failed_rules <> ''

-- Relations that the other files build on. They follow the definitions step by step, without the
-- shortcuts that the jobs take.
WITH host_countries AS (
    SELECT city, country FROM host_cities WHERE country IS NOT NULL GROUP BY ALL
),
joined AS (
    SELECT e.city, e.noc, e.* EXCLUDE (city, noc), r.region, r.notes, h.country
    FROM athlete_events e
    LEFT JOIN noc_regions r ON r.noc = e.noc
    LEFT JOIN host_countries h ON h.city = e.city
),
-- Regions spelled like host countries, and former countries under today's names.
renamed AS (
    SELECT
        *,
        coalesce(
            MAP {'SGP': 'Singapore'}[noc],
            MAP {'USA': 'United States', 'UK': 'United Kingdom'}[region],
            MAP {'Tuvalu': 'Tuvalu'}[team],
            region
        ) AS new_region,
        coalesce(MAP {'Yugoslavia': 'Serbia'}[country], country) AS new_country
    FROM joined
),
conformed AS (
    SELECT
        id, name, sex, age, height, weight, team, noc, new_region AS region, games, year, season,
        sport, event, city, new_country AS country, medal, notes
    FROM renamed
),
deduplicated AS (
    SELECT DISTINCT * FROM conformed
),
both_stages AS (
    SELECT stage, present, rows.* EXCLUDE (stage, present)
    FROM (VALUES ('conformed'), ('distinct')) AS stages (stage)
    LEFT JOIN (
        SELECT 'conformed' AS stage, true AS present, * FROM conformed
        UNION ALL
        SELECT 'distinct', true, * FROM deduplicated
    ) AS rows USING (stage)
),
-- Every text that occurs as a measure, with the whole and the decimal number that it stands for.
readings AS (
    SELECT
        text,
        if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS INTEGER), NULL) AS whole,
        if(
            regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE),
            NULL
        ) AS number
    FROM (SELECT DISTINCT unnest([age, height, weight]) AS text FROM athlete_events
          UNION
          SELECT unnest([age, height, weight]) FROM entry_feed)
),
clean AS (
    SELECT d.* REPLACE (
        a.whole AS age, h.number AS height, w.number AS weight,
        nullif(d.region, 'NA') AS region, nullif(d.medal, 'NA') AS medal
    )
    FROM deduplicated d
    LEFT JOIN readings a ON a.text = d.age
    LEFT JOIN readings h ON h.text = d.height
    LEFT JOIN readings w ON w.text = d.weight
),
unique_entries AS (
    SELECT
        e.* REPLACE (a.whole AS age, h.number AS height, w.number AS weight),
        coalesce(e.medal IN ('Gold', 'Silver', 'Bronze'), false) AS won
    FROM (SELECT DISTINCT * FROM athlete_events) e
    LEFT JOIN readings a ON a.text = e.age
    LEFT JOIN readings h ON h.text = e.height
    LEFT JOIN readings w ON w.text = e.weight
),
measure_values AS (
    SELECT * FROM (
        SELECT
            *,
            unnest(['age', 'height', 'weight']) AS measure,
            unnest([age::DOUBLE, height, weight]) AS value
        FROM unique_entries
    )
    WHERE value IS NOT NULL
),
latest_messages AS (
    SELECT * FROM entry_feed
    WHERE change_kind IN ('add', 'correct', 'withdraw')
        AND id IS NOT NULL AND games IS NOT NULL AND event IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, games, event ORDER BY sent_at DESC NULLS LAST, message_id DESC
    ) = 1
),
conformed_additions AS (
    SELECT
        f.id, f.name, f.sex, f.age, f.height, f.weight, f.team, f.noc,
        coalesce(
            MAP {'SGP': 'Singapore'}[f.noc],
            MAP {'USA': 'United States', 'UK': 'United Kingdom'}[r.region],
            MAP {'Tuvalu': 'Tuvalu'}[f.team],
            r.region
        ) AS region,
        f.games, f.year, f.season, f.sport, f.event, f.city,
        coalesce(MAP {'Yugoslavia': 'Serbia'}[h.country], h.country) AS country,
        f.medal, r.notes
    FROM entry_feed f
    LEFT JOIN noc_regions r ON r.noc = f.noc
    LEFT JOIN host_countries h ON h.city = f.city
    WHERE f.change_kind = 'add'
),
-- The unquoted fields of every delivered record after its file's header; empty ones are null.
delivered_records AS (
    SELECT
        file_name,
        list_kind,
        record_no,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM (
        SELECT
            file_name,
            list_kind,
            regexp_extract_all(content, '[^\r\n]+')[2:] AS records,
            unnest(records) AS record,
            generate_subscripts(records, 1) AS record_no
        FROM (SELECT file_name, 'entries' AS list_kind, content FROM entry_files
              UNION ALL
              SELECT file_name, list_kind, content FROM lookup_files)
    )
),
entry_records AS (
    SELECT
        *,
        len(f) = 15 AS has_width,
        (f[1] IS NULL OR f[1] SIMILAR TO '[+-]?[0-9]+' AND try_cast(f[1] AS BIGINT) IS NOT NULL)
        AND (f[10] IS NULL OR f[10] SIMILAR TO '[+-]?[0-9]+' AND try_cast(f[10] AS INT) IS NOT NULL)
        AS has_numbers
    FROM delivered_records
    WHERE list_kind = 'entries'
)

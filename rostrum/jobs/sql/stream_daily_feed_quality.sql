SELECT
    sent_at::DATE AS sent_day,
    count(*) AS n_messages,
    count(*) FILTER (change_kind = 'add') AS n_adds,
    count(*) FILTER (change_kind = 'correct') AS n_corrections,
    count(*) FILTER (change_kind = 'withdraw') AS n_withdrawals,
    count(*) FILTER (id IS NULL OR games IS NULL OR event IS NULL) AS n_missing_key,
    count(*) FILTER (
        coalesce(age, '') IN ('', 'NA')
        OR coalesce(height, '') IN ('', 'NA')
        OR coalesce(weight, '') IN ('', 'NA')
    ) AS n_missing_measure,
    count(*) FILTER (r.noc IS NULL) AS n_unlisted_noc
FROM (SELECT DISTINCT * FROM entry_feed) f
LEFT JOIN noc_regions r ON r.noc = f.noc
WHERE sent_at IS NOT NULL
GROUP BY ALL

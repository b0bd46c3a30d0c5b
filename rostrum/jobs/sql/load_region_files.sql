SELECT file_name, f[1] AS noc, f[2] AS region, f[3] AS notes
FROM delivered_records
WHERE list_kind = 'regions' AND len(f) = 3

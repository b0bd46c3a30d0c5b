SELECT
    file_name,
    count(f) AS n_records,
    count(f) FILTER (has_width AND has_numbers) AS n_accepted,
    count(f) FILTER (NOT has_width) AS n_bad_width,
    count(f) FILTER (has_width AND NOT has_numbers) AS n_bad_number,
    nullif(original, file_name) AS copy_of
FROM (SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original FROM entry_files)
LEFT JOIN entry_records USING (file_name)
GROUP BY file_name, original

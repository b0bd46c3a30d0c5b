SELECT * REPLACE (nullif(region, 'NA') AS region, nullif(medal, 'NA') AS medal) FROM conformed

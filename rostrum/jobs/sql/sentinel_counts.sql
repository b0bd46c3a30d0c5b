SELECT count(if(coalesce(COLUMNS(*)::VARCHAR, 'NA') = 'NA', true, NULL)) FROM deduplicated

SELECT * FROM deduplicated WHERE region = 'NA'

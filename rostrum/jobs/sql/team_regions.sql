SELECT DISTINCT noc, team, region AS listed_region, new_region AS region FROM renamed

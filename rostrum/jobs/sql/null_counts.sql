SELECT stage, count(if(COLUMNS(* EXCLUDE (stage, present)) IS NULL, present, NULL))
FROM both_stages
GROUP BY stage

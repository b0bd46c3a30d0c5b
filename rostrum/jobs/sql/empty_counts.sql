SELECT
    stage,
    count(if(coalesce(COLUMNS(* EXCLUDE (stage, present))::VARCHAR, '') = '', present, NULL))
FROM both_stages
GROUP BY stage

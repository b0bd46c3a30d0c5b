SELECT * FROM clean WHERE medal IS NOT NULL

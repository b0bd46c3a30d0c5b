SELECT * FROM clean WHERE notes IS NOT NULL

SELECT DISTINCT city, games, (games IS NOT NULL)::BIGINT AS game_count FROM clean

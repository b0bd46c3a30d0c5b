SELECT id, name, games, sport, age
FROM unique_entries
WHERE won AND age BETWEEN 10 AND 80 AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC, name DESC, games DESC, sport DESC) = 1
ORDER BY age DESC, id
LIMIT 10

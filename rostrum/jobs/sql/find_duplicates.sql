SELECT * FROM conformed WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1

SELECT * FROM conformed WHERE id IN (704, 2449)

SELECT DISTINCT games, city, country FROM conformed

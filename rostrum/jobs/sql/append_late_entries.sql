SELECT * FROM conformed UNION SELECT * FROM conformed_additions

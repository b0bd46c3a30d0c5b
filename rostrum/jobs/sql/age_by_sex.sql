SELECT age, sex FROM clean

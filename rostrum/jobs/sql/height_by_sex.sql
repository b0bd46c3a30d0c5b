SELECT height, sex FROM clean

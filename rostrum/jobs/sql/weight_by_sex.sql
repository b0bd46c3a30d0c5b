SELECT weight, sex FROM clean

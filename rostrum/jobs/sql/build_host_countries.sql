SELECT * FROM host_countries

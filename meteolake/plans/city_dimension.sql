-- One country and time zone per city of the city dimension.
SELECT DISTINCT city, country, timezone FROM city_zones

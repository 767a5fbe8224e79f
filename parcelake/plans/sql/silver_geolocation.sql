SELECT * REPLACE (nullif(geolocation_city, '') AS geolocation_city,
                  nullif(geolocation_state, '') AS geolocation_state)
FROM raw_geolocation

-- uses: history, models
SELECT city, lat, lon, cities.note, pm10_avg FROM cities JOIN summary USING (city)

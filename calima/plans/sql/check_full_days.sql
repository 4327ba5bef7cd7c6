-- uses: history, models
SELECT city, day, hours FROM daily QUALIFY hours NOT IN (0, 24) AND day > min(day) OVER ()

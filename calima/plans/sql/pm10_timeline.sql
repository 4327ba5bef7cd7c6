-- uses: history, models
SELECT city, day, pm10, 45::DOUBLE AS pm10_limit, in_episode FROM timeline

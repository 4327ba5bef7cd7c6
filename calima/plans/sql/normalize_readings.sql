-- uses: history, models
SELECT source, city, ts, variable, value, copies FROM readings

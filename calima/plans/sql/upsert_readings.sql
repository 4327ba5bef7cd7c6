-- uses: history, models, updates, merged
SELECT * FROM merged

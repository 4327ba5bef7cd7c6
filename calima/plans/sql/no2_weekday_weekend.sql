-- uses: history, models
SELECT * FROM contrast

-- uses: responses
SELECT * FROM loaded_rows

-- uses: responses
SELECT run_id, source, expected, got, status FROM response_status

-- uses: long_trips
SELECT * FROM long_trips ORDER BY ALL NULLS LAST LIMIT 5

-- uses: trips_model
SELECT * FROM trips_model WHERE trip_minutes >= 30

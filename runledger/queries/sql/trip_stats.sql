-- uses: trips_model
SELECT count(*) AS trip_count,
       round(sum(round(trip_minutes * 100)) / nullif(count(trip_minutes), 0)) / 100
           AS average_trip_minutes
FROM trips_model

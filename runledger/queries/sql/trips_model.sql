SELECT tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
       trip_distance, fare_amount, pickup_zip, dropoff_zip,
       round(((epoch_us(dropoff_at) - epoch_us(pickup_at)) // 1000000) / 60, 2) AS trip_minutes
FROM taxi_trips

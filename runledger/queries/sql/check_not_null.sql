-- uses: trips_model, station_summary
SELECT 'trips_model' AS relation_name, 'pickup_at' AS column_name, pickup_at, dropoff_at,
       NULL::VARCHAR AS station_id, NULL::VARCHAR AS station_name, NULL::DATE AS observation_date
FROM trips_model WHERE pickup_at IS NULL
UNION ALL
SELECT 'trips_model', 'dropoff_at', pickup_at, dropoff_at, NULL, NULL, NULL
FROM trips_model WHERE dropoff_at IS NULL
UNION ALL
SELECT 'weather_daily', 'station_id', NULL, NULL, station_id, station_name, observation_date
FROM weather_daily WHERE station_id IS NULL
UNION ALL
SELECT 'weather_daily', 'observation_date', NULL, NULL, station_id, station_name, observation_date
FROM weather_daily WHERE observation_date IS NULL
UNION ALL
SELECT 'daily_observations', 'weather_observation_key', NULL, NULL,
       station_id, station_name, observation_date
FROM daily_observations WHERE weather_observation_key IS NULL
UNION ALL
SELECT 'station_summary', 'station_id', NULL, NULL, station_id, station_name, NULL
FROM station_summary WHERE station_id IS NULL

-- uses: check_not_null, check_unique, check_observation_ranges, check_summary_reconciles
SELECT test_name, if(count(broken) = 0, 'pass', 'fail') AS status, count(broken) AS failures
FROM (VALUES ('not_null_trips_model_pickup_at'), ('not_null_trips_model_dropoff_at'),
             ('not_null_weather_daily_station_id'), ('not_null_weather_daily_observation_date'),
             ('not_null_daily_observations_weather_observation_key'),
             ('not_null_station_summary_station_id'),
             ('unique_daily_observations_weather_observation_key'),
             ('unique_station_summary_station_id'),
             ('observation_ranges'), ('summary_reconciles')) AS tests (test_name)
LEFT JOIN (SELECT 'not_null_' || relation_name || '_' || column_name AS broken FROM check_not_null
           UNION ALL SELECT 'unique_' || relation_name || '_' || column_name FROM check_unique
           UNION ALL SELECT 'observation_ranges' FROM check_observation_ranges
           UNION ALL SELECT 'summary_reconciles' FROM check_summary_reconciles)
       ON broken = test_name
GROUP BY test_name

SELECT station_id || '__' || strftime(observation_date, '%Y-%m-%d') AS weather_observation_key,
       station_id, station_name, observation_date, min_temp_c, max_temp_c,
       round((low + high) * 0.5, 2)::DOUBLE AS mean_temp_c,
       round(high - low, 2)::DOUBLE AS temperature_range_c,
       precipitation_mm, precipitation_mm > 0 AS is_wet_day
FROM (SELECT *, min_temp_c::VARCHAR::DECIMAL(30, 15) AS low,
                max_temp_c::VARCHAR::DECIMAL(30, 15) AS high
      FROM weather_daily)

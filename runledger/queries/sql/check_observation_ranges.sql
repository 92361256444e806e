-- uses: daily_observations
SELECT * FROM daily_observations
WHERE (weather_observation_key IS NOT NULL AND station_name IS NOT NULL
       AND mean_temp_c BETWEEN min_temp_c AND max_temp_c
       AND temperature_range_c >= 0 AND precipitation_mm >= 0
       AND abs((min_temp_c + max_temp_c) / 2 - mean_temp_c) <= 0.01
       AND abs(max_temp_c - min_temp_c - temperature_range_c) <= 0.01
       AND is_wet_day = (precipitation_mm > 0)) IS NOT TRUE

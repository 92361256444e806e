-- uses: station_summary
-- A freshly built summary differs from a recount exactly where a station has several rows.
SELECT station_id FROM station_summary
QUALIFY (count(*) OVER (PARTITION BY station_id) = 1
         AND station_id IS NOT NULL AND station_name IS NOT NULL
         AND first_observation_date IS NOT NULL AND total_precipitation_mm >= 0
         AND average_mean_temp_c BETWEEN period_min_temp_c AND period_max_temp_c) IS NOT TRUE
UNION ALL
SELECT DISTINCT station_id FROM weather_daily WHERE station_id IS NULL

-- uses: daily_observations
SELECT station_id, station_name,
       min(observation_date) AS first_observation_date,
       max(observation_date) AS last_observation_date,
       count(*) AS observation_days,
       round(sum(round(mean_temp_c * 100)) / nullif(count(mean_temp_c), 0))::BIGINT / 100
           AS average_mean_temp_c,
       min(min_temp_c) AS period_min_temp_c, max(max_temp_c) AS period_max_temp_c,
       round(sum(precipitation_mm::VARCHAR::DECIMAL(30, 15)), 2)::DOUBLE AS total_precipitation_mm,
       count(*) FILTER (is_wet_day) AS wet_days
FROM daily_observations
GROUP BY ALL

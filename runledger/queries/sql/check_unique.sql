-- uses: station_summary
SELECT *, count(*) AS occurrences
FROM (SELECT 'daily_observations' AS relation_name, 'weather_observation_key' AS column_name,
             weather_observation_key AS repeated_value
      FROM daily_observations
      UNION ALL
      SELECT 'station_summary', 'station_id', station_id FROM station_summary)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

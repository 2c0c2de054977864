-- uses: predicted_current_stations, current_events
SELECT * FROM (
    SELECT p.station_id, reading_id, event, units,
           t + to_minutes(CASE event WHEN 'flood' THEN flood_minutes WHEN 'ebb' THEN ebb_minutes
                                     ELSE slack_minutes END) AS t,
           CASE event WHEN 'flood' THEN v * flood_ratio WHEN 'ebb' THEN v * ebb_ratio ELSE 0 END AS v
    FROM predicted_current_stations AS p
    JOIN current_events AS e ON e.station_id = reference_id AND bin_num = reference_bin
)
WHERE t IS NOT NULL AND v IS NOT NULL

-- uses: valid_requests
SELECT * REPLACE (if(needs_datum, upper(datum), NULL) AS datum,
                  if(needs_bin, bin_num, NULL) AS bin_num,
                  coalesce(units, 'metric') AS units,
                  coalesce(time_zone, 'gmt') AS time_zone)
FROM valid_requests

-- uses: split_ranges
SELECT request_id, block_no,
       'https://gauges.example/series?' || replace(concat_ws('&',
           'begin_date=' || url_encode(strftime(block_begin, '%Y%m%d %H:%M')),
           'end_date=' || url_encode(strftime(block_end, '%Y%m%d %H:%M')),
           'station=' || url_encode(station_id),
           'product=' || url_encode(product),
           'application=tide_jobs',
           'format=json',
           'units=' || units,
           'time_zone=' || time_zone,
           if(needs_datum, 'datum=' || url_encode(datum), NULL),
           if(needs_bin, 'bin=' || bin_num, NULL),
           'interval=' || url_encode(interval_code)), '%20', '+') AS url
FROM split_ranges
JOIN valid_requests USING (request_id)

-- uses: counted_readings
SELECT o.*, p.v AS predicted
FROM counted_readings AS o
JOIN counted_readings AS p
  ON p.station_id = o.station_id AND p.units = o.units AND p.t = o.t
 AND p.bin_num IS NOT DISTINCT FROM o.bin_num AND p.datum IS NOT DISTINCT FROM o.datum
WHERE o.product = 'water_level' AND p.product = 'predictions'

SELECT *, struct_pack(station_id, product, bin_num, datum, units) AS series,
       if(units = 'english', 0.3048, 1)::DOUBLE AS unit_m
FROM (SELECT * REPLACE (upper(datum) AS datum) FROM readings)

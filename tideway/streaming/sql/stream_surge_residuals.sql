-- uses: predicted_levels
SELECT station_id, bin_num, datum, units, t, v AS observed, predicted, v - predicted AS residual FROM predicted_levels

-- uses: turning_points
SELECT series.*, t, v, ty FROM turning_points

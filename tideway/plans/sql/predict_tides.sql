-- uses: tide_curves
SELECT request_id, t, v FROM tide_curves WHERE NOT is_hilo

SELECT taxi_id, seq AS last_seq, ts, lon, lat, speed, free_flag, cell_x, cell_y, point_no AS pings
FROM taxi_steps
QUALIFY point_no = max(point_no) OVER (PARTITION BY taxi_id)

SELECT * EXCLUDE (line_pos)
FROM bus_link_times

SELECT * EXCLUDE (from_x, from_y, to_x, to_y, first_no)
FROM rides_with_cells

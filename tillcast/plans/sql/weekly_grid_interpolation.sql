SELECT * FROM weekly_grid

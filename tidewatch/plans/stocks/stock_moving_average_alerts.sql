SELECT * FROM ${stock_moving_average_running}
WHERE tick_no = 1 OR abs(change_percent) > 5

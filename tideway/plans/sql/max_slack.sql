-- uses: current_events
SELECT series.*, t, event, v FROM current_events

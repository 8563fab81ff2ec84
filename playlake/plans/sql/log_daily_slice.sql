-- Every row of the log file of 2026-03-15.
SELECT * FROM play_log WHERE source_file = 'log_data/2026/03/2026-03-15-events.json'

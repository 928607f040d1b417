-- Creation times to the second.
SELECT id, strftime(created_date, '%Y-%m-%d %H:%M:%S') AS formatted FROM replay_tracker

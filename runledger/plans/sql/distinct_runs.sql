-- List the whole queue, each run once.
SELECT run_id, etl_update_ts, reason FROM queue

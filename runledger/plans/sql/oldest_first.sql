-- List the oldest queued runs that one minute of the call quota can serve.
SELECT run_id, etl_update_ts, reason, queue_position::INT AS queue_position
FROM queue
WHERE queue_position <= 999

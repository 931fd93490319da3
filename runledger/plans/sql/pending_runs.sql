-- The head of the activity queue: the oldest runs that were never loaded or are still open.
SELECT run_id, etl_update_ts, reason, queue_position::INT AS queue_position
FROM queue
WHERE queue_position <= 100

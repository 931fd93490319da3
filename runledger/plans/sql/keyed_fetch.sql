-- Fetch and stage the activities of the whole queue, in slices that fit the call quota.
SELECT run_id, (queue_position - 1) // 999 + 1 AS slice_no, count(record_id) AS records
FROM queue
LEFT JOIN (
    activity_run_feed JOIN activity_window ON last_updated BETWEEN window_start AND window_end
) ON pipeline_run_id = run_id
GROUP BY run_id, queue_position

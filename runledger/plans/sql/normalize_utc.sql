-- Give each activity record's start and end in UTC; null if missing or unreadable.
SELECT record_id, starts.instant AS activity_run_start, ends.instant AS activity_run_end
FROM activity_run_feed AS feed
LEFT JOIN instants AS starts ON starts.text = feed.activity_run_start
LEFT JOIN instants AS ends ON ends.text = feed.activity_run_end

-- Alert on firings that started no run within fifteen minutes; a late answer ends the alert.
SELECT DISTINCT factory_name, trigger_run_id, fired.instant AS fired_at
FROM trigger_run_feed JOIN instants AS fired ON fired.text = trigger_run_timestamp
WHERE trigger_run_id IS NOT NULL AND fired.instant IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM workflow_run_feed JOIN instants AS started ON started.text = run_start
    WHERE (try_cast(invoked_by AS JSON) -> '$.id') = to_json(trigger_run_id)
      AND started.instant BETWEEN fired.instant AND fired.instant + INTERVAL 15 MINUTE
)

-- Follow runs through their reruns, to the final outcome.
SELECT run_group AS run_group_id, count(*) AS attempts,
       first(status ORDER BY began, run_id) AS first_status,
       last(run_id ORDER BY began, run_id) AS final_run_id,
       last(status ORDER BY began, run_id) AS final_status,
       (epoch_us(max(began)) - epoch_us(min(began))) // 1000000 AS span_seconds,
       list(run_id) FILTER (is_latest) IS NOT DISTINCT FROM [final_run_id] AS flags_agree
FROM (
    SELECT *, coalesce(run_group_id, run_id) AS run_group,
           coalesce(started_at, last_updated) AS began
    FROM runs
)
GROUP BY run_group
HAVING attempts >= 2

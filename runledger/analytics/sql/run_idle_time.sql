-- Split each run's elapsed time into work and the gaps between its activities.
WITH timed AS (
    SELECT pipeline_run_id, epoch_us(started_at) AS began, epoch_us(ended_at) AS ended,
           began - max(ended) OVER (
               PARTITION BY pipeline_run_id ORDER BY began, activity_run_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap
    FROM activities
    WHERE ended_at >= started_at
      AND coalesce(activity_type, '') NOT IN ('ForEach', 'IfCondition', 'Until')
)
SELECT pipeline_run_id, count(*) AS activities, max(ended) - min(began) AS span_us,
       span_us - sum(greatest(gap, 0))::BIGINT AS busy_us, span_us - busy_us AS idle_us,
       max(greatest(gap, 0)) AS longest_gap_us
FROM timed
GROUP BY pipeline_run_id

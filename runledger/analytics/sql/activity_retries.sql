-- Find flaky activities: how often they are retried, and whether it helps.
SELECT factory_name, pipeline_name, activity_name, count(*) AS attempts,
       count(*) FILTER (attempt > 0) AS retries,
       count(*) FILTER (attempt > 0 AND status = 'Succeeded') AS recovered,
       max(attempt) AS max_attempt,
       sum(if(status = 'Failed', greatest(duration_in_ms, 0), 0))::BIGINT AS failed_ms
FROM (
    SELECT *, try_cast(additional_properties AS JSON) AS extras,
           if(json_type(extras, '$.retryAttempt') LIKE '%BIGINT',
              extras ->> '$.retryAttempt', NULL)::BIGINT AS attempt
    FROM activities
)
GROUP BY ALL
HAVING retries > 0

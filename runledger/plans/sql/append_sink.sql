-- Append the raw activity feed to an archive week by week, and count each append.
SELECT date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS appended,
       (sum(count(*)) OVER (ORDER BY week_start))::BIGINT AS rows_after
FROM activity_run_feed
GROUP BY week_start

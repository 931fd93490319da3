-- Measure how late the records of each feed arrive, to choose a lookback that misses none.
WITH records AS (
    SELECT 'activity_run_feed' AS feed, record_id, pipeline_run_id AS id, activity_run_id AS sub_id,
           last_updated, fetched_at
    FROM activity_run_feed
    UNION
    SELECT 'workflow_run_feed', record_id, run_id, '', last_updated, fetched_at
    FROM workflow_run_feed
    UNION
    SELECT 'trigger_run_feed', record_id, trigger_run_id, '', last_updated, fetched_at
    FROM trigger_run_feed
),
lags AS (
    SELECT feed, fetched_at::DATE AS fetch_date,
           epoch_us(fetched_at) - epoch_us(last_updated) AS lag_us,
           EXISTS (
               SELECT 1 FROM records AS other
               WHERE other.feed = this.feed AND other.id = this.id AND other.sub_id = this.sub_id
                 AND other.last_updated > this.last_updated AND other.fetched_at < this.fetched_at
           ) AS is_overtaken
    FROM records AS this
)
SELECT feed, fetch_date, count(*) AS records,
       count(*) FILTER (lag_us > 3600e6) AS over_hour,
       count(*) FILTER (lag_us > 86400e6) AS over_day,
       floor(max(lag_us) / 1e6)::BIGINT AS max_lag_seconds,
       count(*) FILTER (is_overtaken) AS overtaken
FROM lags
GROUP BY ALL

-- Give the most activities that ran at once on each linked service, for capacity planning.
WITH timed AS (
    SELECT * FROM activities WHERE linked_service_name <> '' AND ended_at > started_at
),
levels AS (
    SELECT factory_name, linked_service_name, this.record_id, this.started_at, count(*) AS running
    FROM timed AS this JOIN timed AS other USING (factory_name, linked_service_name)
    WHERE other.started_at <= this.started_at AND this.started_at < other.ended_at
    GROUP BY ALL
)
SELECT factory_name, linked_service_name, count(*) AS activities, max(running) AS peak,
       first(started_at ORDER BY running DESC, started_at) AS peak_at
FROM levels
GROUP BY ALL

-- Give the rows, bytes and speed of copies per linked service and day.
SELECT factory_name, linked_service_name, last_updated::DATE AS copy_date, count(*) AS copies,
       sum(copy.bytes_read)::BIGINT AS bytes_read,
       coalesce(sum(copied), 0)::BIGINT AS rows_copied,
       coalesce(sum(skipped), 0)::BIGINT AS rows_skipped,
       1000 * sum(copy.bytes_read) / sum(duration_in_ms) AS bytes_per_second
FROM (
    SELECT *,
           if(json_type(output_json, '$.rowsCopied') LIKE '%BIGINT',
              output_json ->> '$.rowsCopied', NULL)::BIGINT AS copied,
           if(json_type(output_json, '$.rowsSkipped') LIKE '%BIGINT',
              output_json ->> '$.rowsSkipped', NULL)::BIGINT AS skipped
    FROM measured_copies
) AS copy
GROUP BY ALL

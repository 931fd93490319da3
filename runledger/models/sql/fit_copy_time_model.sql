-- Fit each linked service's copy time as a fixed overhead plus a cost per megabyte.
SELECT factory_name, linked_service_name, count(*) AS copies,
       regr_intercept(duration_in_ms, bytes_read / 1e6) AS overhead_ms,
       regr_slope(duration_in_ms, bytes_read / 1e6) AS ms_per_mb,
       if(count(DISTINCT duration_in_ms) > 1, corr(duration_in_ms, bytes_read / 1e6) ** 2, NULL)
           AS r_squared
FROM measured_copies
GROUP BY ALL
HAVING copies >= 10 AND count(DISTINCT bytes_read) >= 2

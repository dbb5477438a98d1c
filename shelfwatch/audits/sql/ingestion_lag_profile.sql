WITH logs AS (
    SELECT 'task_versions' AS log_name, country_code, partition_time, changed_at::TIMESTAMP AS event_at,
           to_json(t) AS whole FROM task_versions t
    UNION ALL SELECT 'check_versions', country_code, partition_time, changed_at::TIMESTAMP, to_json(t)
    FROM check_versions t
    UNION ALL SELECT 'missing_reports', country_code, partition_time, changed_at::TIMESTAMP, to_json(t)
    FROM missing_reports t
    UNION ALL SELECT 'action_results', country_code, partition_time, changed_at::TIMESTAMP, to_json(t)
    FROM action_results t
    UNION ALL SELECT 'stock_events', country_code, partition_time, booked_at, to_json(t) FROM stock_events t
), lags AS (
    SELECT *, date_trunc('month', partition_time)::DATE AS arrival_month,
           (partition_time::DATE - event_at::DATE)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY log_name, country_code, arrival_month ORDER BY lag_days) AS covered
    FROM logs
)
SELECT log_name, country_code, arrival_month, count(*) AS row_count, count(*) - count(DISTINCT whole) AS repeated_rows,
       count(*) FILTER (lag_days > 1) AS late_rows, max(lag_days) AS max_lag_days,
       min(lag_days) FILTER (covered >= 0.99) AS p99_lag_days
FROM lags GROUP BY ALL

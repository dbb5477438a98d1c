SELECT country_code, store_no, task_id, sales_line, rule_id, best_before, quantity, is_old,
       local_at AS first_local, last_deleted, zero_stock_at
FROM $window_tasks WHERE eligible
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, task_id ORDER BY local_at, ingested_at, changed_at) = 1

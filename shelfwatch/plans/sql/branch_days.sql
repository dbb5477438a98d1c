-- Each ledger step with the days of its six branches, and the status and quantity of each day.
WITH lots AS (
    SELECT l.*, a.action_at, a.action_user, a.closed_at, check_local::DATE AS event_day,
           if(is_removed OR is_not_found, check_local::DATE, NULL) AS staff_day
    FROM $ledger_steps l
    ANTI JOIN $early_deleted_tasks USING (country_code, store_no, task_id)
    LEFT JOIN $task_actions a USING (country_code, store_no, task_id)
), days AS (
    SELECT calendar_date AS day FROM calendar_days WHERE calendar_date <= $last_day
), carts AS (
    FROM lots WHERE is_removed AND due_date <= $last_day AND staff_day <= $last_day
)
SELECT *, 1 AS branch, event_day AS work_date, status AS day_status, task_quantity AS quantity
FROM lots WHERE due_date > coalesce(staff_day, $last_day)
UNION ALL
SELECT lots.*, 2, day, if(day = event_day, status, 'PENDING'), if(day = event_day, check_quantity, task_quantity)
FROM lots JOIN days ON day BETWEEN due_date AND coalesce(event_day, zero_stock_at::DATE, $last_day)
WHERE (status = 'DONE' AND previous_status = 'OPEN') IS NOT TRUE
UNION ALL
SELECT *, 3, staff_day, 'DONE', 0 FROM lots WHERE status = 'DONE'
UNION ALL
SELECT lots.*, 4, day, 'PENDING', task_quantity FROM lots JOIN days ON day = staff_day WHERE due_date <= day
UNION ALL
SELECT carts.*, 5, day, 'OPEN', check_quantity
FROM carts JOIN days ON day BETWEEN staff_day AND coalesce(closed_at::DATE - 1, $last_day)
UNION ALL
SELECT *, 6, closed_at::DATE, 'DONE', check_quantity
FROM carts
WHERE action_at IS NOT NULL AND check_quantity > 0 AND (action_user IN ('BBDEXPIRED', 'BBDZEROSTOCK')) IS NOT TRUE

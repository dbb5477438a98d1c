-- One row per task, day and status, with the kind of its step.
WITH shown AS (
    SELECT * REPLACE (day_status AS status,
                      CASE WHEN branch = 6 THEN action_at WHEN day_status <> 'PENDING' THEN check_local END
                          AS check_local,
                      if(day_status = 'PENDING', NULL, checked_by) AS checked_by,
                      if(branch = 6, action_user, check_user) AS check_user),
           CASE WHEN branch IN (1, 5, 6) THEN if(contains(cart_creator, 'BBD'), cart_creator, 'User')
                WHEN day_status <> 'PENDING' THEN checked_by
                WHEN branch = 2 THEN if(regexp_matches(task_created_by, 'BBD|MMS'), task_created_by, 'User') END
                    AS actor
    FROM $branch_days WHERE work_date BETWEEN $first_day AND $last_day
), picked AS (
    SELECT DISTINCT ON (country_code, store_no, task_id, work_date, status) * FROM shown
    WHERE work_date IS DISTINCT FROM zero_stock_at::DATE OR checked_by <> 'BBDStockZero'
    ORDER BY branch DESC
)
SELECT *, coalesce(check_local, timezone('UTC', timezone('Europe/Bucharest', work_date + INTERVAL 1 MICROSECOND)))
              AS probe_at,
       CASE WHEN status = 'PENDING' OR branch = 2 AND NOT (is_removed OR is_not_found)
                 THEN if(status = 'DONE' AND checked_by = 'BBDStockZero', NULL, 'waiting')
            WHEN status = 'DONE' AND quantity > 0
                 THEN if(check_user = 'placeholder_for_future_to_be_filled'
                         OR check_user IS NULL AND check_local::DATE > best_before, 'expired', 'actioned')
            WHEN is_not_found THEN 'absent'
            WHEN is_removed THEN 'removed' END AS step,
       CASE step WHEN 'waiting' THEN 2 WHEN 'absent' THEN 3 WHEN 'removed' THEN 4 ELSE 5 END AS tool_order,
       CASE step WHEN 'waiting' THEN 'bbd_to_be_checked' WHEN 'absent' THEN 'bbd_checked_not_found'
                 WHEN 'removed' THEN 'bbd_checked_removed_from_shelf' WHEN 'expired' THEN 'bbd_expired_without_action'
                 ELSE 'bbd_actioned' END AS plain_tool
FROM picked WHERE step IS NOT NULL

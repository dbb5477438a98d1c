WITH carts AS (
    SELECT country_code, store_no, task_id, grace_days, due_date, o AS opened
    FROM $due_tasks JOIN $first_open o USING (country_code, store_no, task_id)
    WHERE due_date IS NOT NULL AND o.quantity > 0
), steps AS (
    SELECT country_code, store_no, task_id, 'bbd_checked_removed_from_shelf' AS tool, grace_days, opened.created_by,
           opened.local_at::DATE - least(due_date, opened.local_at::DATE) AS days
    FROM carts
    UNION ALL
    SELECT country_code, store_no, task_id, 'bbd_actioned', grace_days, d.created_by,
           d.local_at::DATE - opened.local_at::DATE
    FROM carts JOIN $first_done d USING (country_code, store_no, task_id)
    WHERE d.quantity > 0 AND d.changed_at >= opened.changed_at
)
SELECT country_code, store_no, task_id, tool, grace_days, days::INT AS days_to_execution,
       CASE WHEN days > grace_days THEN if(created_by = 'BBDStockZero', 'Zero stock-no action', 'Expired-no action')
            WHEN 100 * days <= 33 * greatest(grace_days, 1) THEN 'Fast actioned'
            WHEN 100 * days <= 66 * greatest(grace_days, 1) THEN 'Medium actioned'
            ELSE 'Slow actioned' END AS reaction_time
FROM steps

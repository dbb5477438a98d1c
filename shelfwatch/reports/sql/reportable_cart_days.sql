WITH days AS (
    SELECT country_code, store_no, o.check_id, article_no, bundle_no, variant_no, o.best_before,
           o.changed_at AS booked_at,
           d.changed_at::DATE AS done_on,
           unnest(generate_series(o.changed_at::DATE, least(o.best_before + 2, $last_day), INTERVAL 1 DAY))::DATE
               AS work_date
    FROM $first_open o
    JOIN $first_tasks USING (country_code, store_no, task_id)
    LEFT JOIN $first_done d USING (country_code, store_no, task_id)
    WHERE o.quantity > 0 AND o.best_before IS NOT NULL
)
SELECT country_code, store_no, check_id, work_date, work_date > days.booked_at::DATE AS is_pending, level AS syst_stock,
       (best_before - work_date)::INT AS days_to_expiry
FROM days
ANTI JOIN $closed_days USING (country_code, store_no, work_date)
ASOF LEFT JOIN $system_levels USING (country_code, store_no, article_no, bundle_no, variant_no, booked_at)
WHERE NOT is_pending OR level > 0 AND (work_date >= done_on) IS NOT TRUE

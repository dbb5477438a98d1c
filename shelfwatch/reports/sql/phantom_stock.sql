SELECT country_code, store_no, check_id, c.changed_at AS checked_at,
       last(level ORDER BY booked_at) FILTER (booked_at <= c.changed_at) AS syst_stock,
       min(booked_at) FILTER (booked_at > c.changed_at AND level <= 0.1) AS emptied_at
FROM $first_checks c
JOIN $first_tasks USING (country_code, store_no, task_id)
JOIN $system_levels USING (country_code, store_no, article_no, bundle_no, variant_no)
WHERE status = 'DONE' AND c.quantity = 0 AND by_staff
GROUP BY ALL HAVING syst_stock > 0.1

WITH ends AS (
    SELECT country_code, store_no, task_id, min(local_at::DATE) AS end_day
    FROM (FROM $typed_checks UNION ALL BY NAME FROM $typed_tasks WHERE is_deleted) GROUP BY ALL
)
SELECT country_code, store_no, calendar_date AS work_date, count(*) AS waiting,
       count(*) FILTER (due_date = calendar_date) AS newly_due,
       count(*) FILTER (end_day = calendar_date) AS ended,
       count(*) FILTER (best_before < calendar_date) AS past_date
FROM $due_tasks
LEFT JOIN ends USING (country_code, store_no, task_id)
JOIN calendar_days ON calendar_date BETWEEN due_date AND least(end_day, $last_day)
GROUP BY ALL

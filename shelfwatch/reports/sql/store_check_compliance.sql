WITH counted AS (
    SELECT *, EXISTS (FROM $typed_checks c
                      WHERE c.country_code = t.country_code AND c.store_no = t.store_no AND c.task_id = t.task_id
                        AND c.status IN ('OPEN', 'DONE') AND c.by_staff AND c.local_at::DATE = t.due_date) AS in_time
    FROM (SELECT *, due_date AS work_date FROM $due_tasks) t
    ANTI JOIN $closed_days USING (country_code, store_no, work_date)
    WHERE due_date <= $last_day
      AND NOT EXISTS (FROM $typed_tasks v
                      WHERE v.country_code = t.country_code AND v.store_no = t.store_no AND v.task_id = t.task_id
                        AND v.is_deleted AND v.local_at::DATE < t.due_date)
), months AS (
    SELECT country_code, store_no, date_trunc('month', due_date)::DATE AS due_month,
           count(*) AS due_tasks, count(*) FILTER (in_time) AS on_time
    FROM counted GROUP BY ALL
)
SELECT *, on_time / due_tasks AS on_time_rate,
       (rank() OVER (PARTITION BY country_code, due_month ORDER BY on_time / due_tasks DESC))::INT AS country_rank
FROM months

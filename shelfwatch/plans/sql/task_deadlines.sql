SELECT country_code, store_no, task_id, best_before, r.grace_days, department_no,
       best_before - r.grace_days::INT AS grace_start, due_date
FROM $due_tasks JOIN $rule_cover r USING (country_code, store_no, rule_id, created_at)

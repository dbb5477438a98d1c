SELECT country_code, store_no, task_id, best_before, max(r.grace_days) AS grace_days,
       min(best_before - r.grace_days::INT) AS grace_start, best_before < $run_date AS past_date
FROM $final_tasks JOIN $rule_cover r USING (country_code, store_no, rule_id, created_at)
WHERE NOT is_deleted AND date_source IS DISTINCT FROM 'MARKDOWN'
GROUP BY ALL HAVING grace_start <= $run_date

SELECT country_code, store_no, task_id, min(changed_at::DATE) AS deleted_on
FROM $typed_tasks JOIN $rule_cover USING (country_code, store_no, rule_id, created_at)
WHERE is_deleted AND partition_time >= $first_day AND year(created_at) NOT BETWEEN 2000 AND 2022
  AND changed_at::DATE < best_before - grace_days::INT
GROUP BY ALL

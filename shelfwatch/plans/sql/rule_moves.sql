-- The day on which each task first used each rule id, with every row of that rule.
SELECT m.*, r.grace_days
FROM (SELECT country_code, store_no, task_id, rule_id, min(changed_at)::DATE AS rule_since
      FROM $typed_tasks WHERE partition_time >= $first_day GROUP BY ALL) m
JOIN merchandise_rules r USING (country_code, rule_id)

-- For each store, rule id and creation time in the logs, every rule row that covers it.
SELECT m.*, r.grace_days, r.department_no, r.main_group_no, r.group_no, r.subgroup_no
FROM (SELECT country_code, store_no, rule_id, created_at FROM $typed_tasks
      UNION SELECT country_code, store_no, rule_id, created_at FROM $typed_reports) m
JOIN merchandise_rules r USING (country_code, rule_id)
WHERE r.is_active AND coalesce(r.store_no, m.store_no) = m.store_no AND m.created_at BETWEEN r.active_from
    AND r.active_to

WITH days AS (
    SELECT country_code, store_no, task_id, changed_at::DATE AS work_date,
           last(best_before ORDER BY changed_at, ingested_at) AS best_before
    FROM $typed_checks WHERE partition_time >= $first_day GROUP BY ALL
), judged AS (
    SELECT DISTINCT ON (country_code, store_no, task_id, work_date)
           country_code, store_no, task_id AS check_id, work_date, rule_id, rule_since, grace_days,
           (best_before - work_date)::INT AS days_to_expiry
    FROM days JOIN $rule_moves USING (country_code, store_no, task_id)
    WHERE rule_since <= work_date
    ORDER BY rule_since DESC, grace_days DESC NULLS LAST, rule_id
)
FROM judged WHERE days_to_expiry <= grace_days

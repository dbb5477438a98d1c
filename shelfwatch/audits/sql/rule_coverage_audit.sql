WITH covers AS (
    SELECT country_code, store_no, task_id, rule_id, count(r.rule_id) AS rule_rows, count(DISTINCT grace_days) AS graces
    FROM $first_tasks LEFT JOIN $rule_cover r USING (country_code, store_no, rule_id, created_at)
    WHERE rule_id IS NOT NULL GROUP BY ALL
)
SELECT country_code, rule_id, count(*) AS tasks, count(*) FILTER (rule_rows = 0) AS uncovered,
       count(*) FILTER (rule_rows >= 2) AS multiply_covered, count(*) FILTER (graces >= 2) AS conflicting
FROM covers GROUP BY ALL

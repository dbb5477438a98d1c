WITH placed AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) country_code, store_no, task_id, department_no, main_group_no
    FROM $first_tasks JOIN $rule_cover USING (country_code, store_no, rule_id, created_at)
    ORDER BY department_no NULLS LAST, main_group_no NULLS LAST
), levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM $finished_actions LEFT JOIN placed
      USING (country_code, store_no, task_id)
)
SELECT action_name, depth, if(depth >= 1, l.country_code, NULL) AS country_code,
       if(depth >= 2, l.department_no, NULL) AS department_no, if(depth = 3, l.main_group_no, NULL) AS main_group_no,
       count(*) AS actions, count(DISTINCT (l.country_code, store_no)) AS stores,
       sum(amount_or_zero)::DECIMAL(28, 3) AS quantity
FROM levels l GROUP BY 1, 2, 3, 4, 5

WITH opening AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) v.*, r.rule_id IS NOT NULL AS covered
    FROM $window_tasks v
    LEFT JOIN $untraceable_tasks u USING (country_code, store_no, task_id)
    LEFT JOIN $rule_cover r USING (country_code, store_no, rule_id, created_at)
    WHERE eligible AND (u.reason IS NULL OR NOT is_old)
    ORDER BY local_at, ingested_at, changed_at
), entries AS (
    SELECT DISTINCT country_code, store_no, task_id,
           if(l.status IS NULL, 'unchecked', if(c.check_id IS NULL, 'recovered', 'checked')) AS entry
    FROM $ledger_steps l
    LEFT JOIN (FROM $check_steps WHERE clock = 'local') c USING (country_code, store_no, task_id, sales_line)
)
SELECT country_code, store_no,
       CASE WHEN covered IS NULL THEN coalesce(reason, 'not_eligible')
            WHEN NOT covered THEN 'no_rule'
            WHEN entry IS NULL THEN 'no_qualifying_check'
            WHEN deleted_on IS NOT NULL THEN 'deleted_early'
            ELSE entry END AS fate,
       count(*) AS tasks
FROM (SELECT DISTINCT country_code, store_no, task_id FROM $window_tasks)
LEFT JOIN $untraceable_tasks USING (country_code, store_no, task_id)
LEFT JOIN opening USING (country_code, store_no, task_id)
LEFT JOIN entries USING (country_code, store_no, task_id)
LEFT JOIN $early_deleted_tasks USING (country_code, store_no, task_id)
GROUP BY ALL

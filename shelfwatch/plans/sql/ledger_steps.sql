-- The ledger under each task's preferred rule: one row per task and status.
WITH opening AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) v.*
    FROM $window_tasks v LEFT JOIN $untraceable_tasks u USING (country_code, store_no, task_id)
    WHERE eligible AND (u.reason IS NULL OR NOT is_old)
    ORDER BY local_at, ingested_at, changed_at
), lots AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) *, best_before - grace_days::INT AS grace_start
    FROM opening JOIN $rule_cover USING (country_code, store_no, rule_id, created_at)
    ORDER BY grace_days DESC NULLS LAST, department_no NULLS LAST, main_group_no NULLS LAST,
             group_no NULLS LAST, subgroup_no NULLS LAST
), own AS (
    FROM $check_steps WHERE clock = 'local'
), unpaired AS (
    FROM lots ANTI JOIN own USING (country_code, store_no, task_id, sales_line)
), steps AS (
    SELECT country_code, store_no, task_id, status, check_id, step_at AS check_local, own.quantity AS check_quantity,
           own.created_by AS checked_by, own.created_by AS cart_creator, check_user, previous_status,
           status = 'OPEN' AND own.quantity > 0 AND by_staff AND own.created_by IS NOT NULL AS is_removed,
           status = 'DONE' AND by_staff AS is_not_found
    FROM lots JOIN own USING (country_code, store_no, task_id, sales_line)
    WHERE kind = 'checked' AND step_at::DATE >= grace_start
    UNION ALL BY NAME
    SELECT country_code, store_no, task_id FROM unpaired WHERE NOT last_deleted
    UNION ALL BY NAME
    SELECT country_code, store_no, task_id, status, check_id, check_local, r.quantity AS check_quantity, checked_by,
           cart_creator, status = 'OPEN' AS is_removed, status = 'DONE' AS is_not_found
    FROM unpaired JOIN $recoveries r USING (country_code, store_no, task_id, changed_at, ingested_at)
    WHERE last_deleted
)
SELECT steps.* REPLACE (is_removed IS TRUE AS is_removed, is_not_found IS TRUE AS is_not_found),
       sales_line, article_no, bundle_no, variant_no, sub_article_no, lot_no, best_before, date_source, zero_stock_at,
       created_by AS task_created_by, grace_days, department_no, main_group_no, group_no, subgroup_no, grace_start,
       if(grace_start IS NULL, NULL, greatest(grace_start, local_at::DATE)) AS due_date,
       nullif(quantity, 0) AS task_quantity
FROM steps JOIN lots USING (country_code, store_no, task_id)

WITH progress AS (
    SELECT country_code, store_no, task_id, true AS has_check,
           bool_or(status = 'OPEN' AND quantity > 0) AS has_cart,
           bool_or(status = 'DONE' AND quantity > 0) AS has_closing
    FROM $typed_checks GROUP BY ALL
), finished AS (
    SELECT DISTINCT country_code, store_no, check_id AS task_id, true AS has_action FROM action_results
    WHERE status = 'DONE'
)
SELECT country_code, date_trunc('month', changed_at)::DATE AS cohort_month,
       CASE date_source IN ('MMSSTORE', 'MMSSTORE_INITIAL_LOAD', 'MARKDOWN')
            WHEN true THEN 'automatic' WHEN false THEN 'manual' ELSE 'unknown' END AS source_class,
       count(*) AS tasks, count(has_check) AS checked, count(*) FILTER (has_cart) AS carted,
       count(*) FILTER (has_cart AND has_closing) AS closed,
       count(*) FILTER (has_cart AND has_closing AND has_action) AS finished
FROM $first_tasks
LEFT JOIN progress USING (country_code, store_no, task_id)
LEFT JOIN finished USING (country_code, store_no, task_id)
GROUP BY ALL

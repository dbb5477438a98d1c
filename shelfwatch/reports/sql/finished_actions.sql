-- The latest DONE result of each check and named action.
SELECT DISTINCT ON (country_code, store_no, check_id, action_name)
       country_code, store_no, check_id AS task_id, action_name, changed_at::TIMESTAMP AS finished_at,
       quantity AS amount,
       max(coalesce(quantity, 0))
           OVER (PARTITION BY country_code, store_no, check_id, action_name, changed_at) AS amount_or_zero
FROM action_results WHERE status = 'DONE' AND action_name IS NOT NULL
ORDER BY changed_at DESC, quantity DESC NULLS LAST

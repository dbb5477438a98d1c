WITH states AS (
    SELECT country_code, store_no, sub_article_no, best_before, changed_at::DATE AS work_date,
           'to_be_checked' AS state, task_id AS subject_id
    FROM $typed_tasks WHERE NOT is_deleted
    UNION
    SELECT country_code, store_no, sub_article_no, best_before, changed_at::DATE,
           CASE WHEN status = 'OPEN' THEN 'to_be_actioned' WHEN status = 'DONE' AND quantity > 0 THEN 'actioned'
                WHEN status = 'DONE' AND quantity = 0 THEN 'checked_not_found' END, check_id
    FROM $typed_checks
), followed AS (
    SELECT *, CASE state WHEN 'to_be_checked' THEN 3 WHEN 'actioned' THEN 5 ELSE 4 END AS step,
           lag(state) OVER (PARTITION BY country_code, store_no, sub_article_no, best_before
                            ORDER BY work_date, step, state, subject_id) AS previous_state
    FROM states WHERE state IS NOT NULL AND sub_article_no IS NOT NULL AND best_before IS NOT NULL
)
SELECT * EXCLUDE (step),
       count(*) FILTER (state IS DISTINCT FROM previous_state)
           OVER (PARTITION BY country_code, store_no, sub_article_no, best_before ORDER BY work_date, step) AS run_no,
       state || if(state = previous_state AND state LIKE 'to_be%', '_pending', '') AS state_new
FROM followed

SELECT country_code,
       (SELECT count(DISTINCT (store_no, task_id)) FROM $task_ledger t WHERE t.country_code = z.country_code)
           AS ledger_tasks,
       (SELECT count(DISTINCT (store_no, task_id, work_date)) FROM $task_days t
        WHERE t.country_code = z.country_code AND work_date IS NOT NULL) AS task_dates,
       (SELECT count(DISTINCT (store_no, sub_article_no, missing_date, tool)) FROM $missing_days t
        WHERE t.country_code = z.country_code) AS missing_steps,
       (SELECT count(DISTINCT (store_no, sub_article_no, work_date, tool)) FROM $missing_facts t
        WHERE t.country_code = z.country_code) AS published_missing_steps,
       (SELECT count(*) FROM $checked_facts t WHERE t.country_code = z.country_code) AS published_checked_rows
FROM country_zones z

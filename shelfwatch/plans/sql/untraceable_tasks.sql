WITH versions AS (
    SELECT v.*,
           EXISTS (FROM $typed_reports r
                   WHERE r.country_code = v.country_code AND r.store_no = v.store_no
                       AND r.sub_article_no = v.sub_article_no
                     AND r.has_bbd = 'NO' AND r.partition_time >= $first_day
                     AND epoch_ms(r.changed_at) - epoch_ms(v.local_at) BETWEEN -999 AND 1999) AS echoed,
           EXISTS (FROM $typed_checks c
                   WHERE c.country_code = v.country_code AND c.store_no = v.store_no
                       AND c.sub_article_no = v.sub_article_no
                     AND c.best_before = v.best_before AND c.partition_time >= $first_day) AS date_checked,
           EXISTS (FROM $typed_checks c
                   WHERE c.country_code = v.country_code AND c.store_no = v.store_no AND c.task_id = v.task_id
                     AND c.partition_time >= $first_day) AS checked
    FROM $window_tasks v WHERE is_old
), tasks AS (
    SELECT country_code, store_no, task_id, bool_or(echoed) AS echoed, bool_or(checked) AS checked,
           bool_or(last_deleted IS TRUE AND NOT echoed AND NOT date_checked) AS vanished
    FROM versions GROUP BY ALL
)
SELECT country_code, store_no, task_id, 'untraceable' AS reason FROM tasks WHERE vanished
UNION ALL
SELECT country_code, store_no, task_id, 'missing_only'
FROM tasks
SEMI JOIN (SELECT country_code, task_id FROM tasks WHERE NOT vanished GROUP BY ALL
           HAVING bool_or(echoed) AND NOT bool_or(checked)) USING (country_code, task_id)
WHERE NOT vanished

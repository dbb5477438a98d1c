WITH acts AS (
    SELECT country_code, store_no, 'task_versions' AS log_name, changed_at,
           if(regexp_matches(created_by, 'BBD|MMS'), created_by, 'User') AS actor
    FROM $first_tasks
    UNION ALL
    SELECT country_code, store_no, 'check_versions', changed_at, if(contains(created_by, 'BBD'), created_by, 'User')
    FROM $first_checks
    UNION ALL
    SELECT country_code, store_no, 'missing_reports', changed_at,
           CASE WHEN regexp_matches(changed_by, '[@ ]') THEN 'User'
                WHEN changed_by = 'missing_bbd_job' THEN 'scheduler_missing_bbd' ELSE changed_by END
    FROM (SELECT DISTINCT country_code, store_no, sub_article_no, changed_at, changed_by FROM $typed_reports)
), counted AS (
    SELECT country_code, store_no, log_name, date_trunc('month', changed_at)::DATE AS activity_month, actor,
           count(*) AS events
    FROM acts GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY country_code, store_no, log_name, activity_month) AS share
FROM counted

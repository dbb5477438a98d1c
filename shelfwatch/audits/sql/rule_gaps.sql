WITH records AS (
    SELECT country_code, store_no, rule_id, created_at, task_id, NULL AS reported_day FROM $typed_tasks
    UNION SELECT country_code, store_no, rule_id, created_at, NULL, sub_article_no || '/' || missing_date
    FROM $typed_reports
), judged AS (
    SELECT m.country_code, m.store_no, m.rule_id, m.created_at, m.task_id, m.reported_day,
           count(r.rule_id) AS rule_rows,
           count(r.rule_id) FILTER (applies) AS own_rows,
           count(*) FILTER (usable) AS periods,
           count(*) FILTER (usable AND created_at BETWEEN active_from AND active_to) AS covering,
           max(active_to) FILTER (usable AND active_to < created_at) AS lapsed_at,
           min(active_from) FILTER (usable AND active_from > created_at) AS resumes_at
    FROM records m LEFT JOIN merchandise_rules r ON r.country_code = m.country_code AND r.rule_id = m.rule_id,
         LATERAL (SELECT coalesce(r.store_no, m.store_no) = m.store_no AS applies,
                         applies AND is_active AND active_from <= active_to AS usable)
    WHERE m.country_code IN (SELECT country_code FROM country_zones)
    GROUP BY ALL
)
SELECT country_code, store_no, rule_id,
       CASE WHEN rule_id IS NULL THEN 'no_rule_id'
            WHEN rule_rows = 0 THEN 'unknown_rule'
            WHEN own_rows = 0 THEN 'other_stores'
            WHEN periods = 0 THEN 'never_in_force'
            WHEN created_at IS NULL THEN 'no_creation_time'
            WHEN lapsed_at IS NULL THEN 'not_yet_in_force'
            WHEN resumes_at IS NULL THEN 'lapsed'
            ELSE 'between_periods' END AS reason,
       lapsed_at, resumes_at, count(DISTINCT task_id) AS tasks, count(DISTINCT reported_day) AS reported_days,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM judged WHERE covering = 0 GROUP BY ALL

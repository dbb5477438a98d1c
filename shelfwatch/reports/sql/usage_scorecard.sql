WITH open_work AS (
    SELECT *, date_trunc('week', work_date)::DATE AS week_start,
           (store_no, work_date,
            coalesce(task_id, concat_ws('/', article_no, bundle_no, variant_no, sub_article_no))) AS one_case
    FROM $operations_daily WHERE tool IN ('bbd_missing', 'bbd_to_be_checked', 'bbd_checked_removed_from_shelf')
)
SELECT ['department', 'store', NULL, 'country'][1 + grouping(store_no, department_no)] AS level, country_code, store_no,
       department_no, week_start, tool, count(DISTINCT one_case) AS cases,
       count(DISTINCT one_case) FILTER (current_state IN ('added', 'checked_not_found', 'actioned')
                                        OR tool = 'bbd_to_be_checked' AND current_state = 'to_be_actioned')
           AS done_cases,
       count(DISTINCT one_case) FILTER (ends_with(tool_new, '_pending')) AS carried_over,
       done_cases / cases AS usage_rate
FROM open_work GROUP BY country_code, week_start, tool, ROLLUP (store_no, department_no)

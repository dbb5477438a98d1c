WITH steps AS (
    SELECT country_code, store_no, 'missing' AS workflow, sub_article_no::TEXT AS subject, missing_date AS work_date,
           list_position(['NO', 'YES'], has_bbd) - 1 AS tool_order, false AS lapsed
    FROM $typed_reports
    UNION
    SELECT country_code, store_no, 'checked', check_id, changed_at::DATE, 2, created_by = 'BBDExpired'
    FROM $first_checks
    UNION
    SELECT country_code, store_no, 'checked', check_id, changed_at::DATE,
           list_position(['DONE0', 'OPEN1', 'DONE1'], status || sign(quantity)) + 2, false
    FROM $typed_checks WHERE by_staff
), ended AS (
    SELECT *, max(tool_order) OVER (PARTITION BY country_code, store_no, workflow, subject, work_date) AS last_order
    FROM steps WHERE tool_order IS NOT NULL
)
SELECT * EXCLUDE (lapsed),
       CASE WHEN 3 IN (tool_order, last_order) THEN 'checked_not_found'
            WHEN lapsed THEN 'expired_without_checking'
            ELSE ['to_be_added', 'added', 'to_be_checked', NULL, 'to_be_actioned', 'actioned'][last_order + 1] END
                AS current_state,
       strftime(work_date, '%Y%m%d')::BIGINT * 10 + [1, 2, 3, 4, 4, 5][tool_order + 1] AS sort_key
FROM ended

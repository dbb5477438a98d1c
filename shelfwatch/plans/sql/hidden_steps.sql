WITH marked AS (
    SELECT *, CASE WHEN tool = 'bbd_expired_without_action' THEN 'expired'
                   WHEN tool = 'bbd_actioned' AND NOT finished THEN 'unfinished' END AS dropped,
           1 + list_position(['bbd_to_be_checked', 'bbd_checked_not_found', 'bbd_checked_removed_from_shelf',
                              'bbd_actioned'], tool) AS place
    FROM $resolved_task_days
    LEFT JOIN (SELECT country_code, check_id, bool_or(action_name IS NULL OR status = 'DONE') IS TRUE AS finished
               FROM $latest_results GROUP BY ALL) USING (country_code, check_id)
), ordered AS (
    SELECT *,
           CASE WHEN place IN (2, 4) THEN min(work_date) OVER task
                WHEN place = 5 THEN min(work_date) FILTER (place = 4) OVER task END AS start_date,
           lag(place) OVER (PARTITION BY country_code, store_no, task_id, place IN (2, 4)
                            ORDER BY work_date, place, status) = place AS is_pending,
           max(place) OVER (PARTITION BY country_code, store_no, task_id, work_date) AS last_place
    FROM marked WHERE dropped IS NULL WINDOW task AS (PARTITION BY country_code, store_no, task_id)
), stated AS (
    SELECT *, CASE WHEN 3 IN (place, last_place) THEN 'checked_not_found'
                   WHEN place = 2 AND creator = 'BBDExpired' THEN 'expired_without_checking'
                   ELSE ['to_be_checked', NULL, 'to_be_actioned', 'actioned'][last_place - 1] END AS state
    FROM ordered
    UNION ALL BY NAME
    SELECT country_code, store_no, sub_article_no, best_before, start_date, missing_date AS work_date, 1 AS place
    FROM $missing_events WHERE is_add AND missing_date >= $first_day
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY country_code, store_no, sub_article_no, best_before, start_date
                               ORDER BY work_date, place, task_id, status) AS previous_state
    FROM stated
    UNION ALL BY NAME
    FROM marked WHERE dropped IS NOT NULL
), graces AS (
    SELECT DISTINCT ON (country_code, store_no, task_id, work_date)
           country_code, store_no, task_id, work_date, r.grace_days AS current_grace
    FROM marked JOIN $rule_moves r USING (country_code, store_no, task_id) WHERE rule_since <= work_date
    ORDER BY rule_since DESC, r.grace_days DESC NULLS LAST
)
SELECT country_code, store_no, task_id, work_date, status, tool,
       CASE WHEN dropped IS NOT NULL THEN dropped
            WHEN shut THEN 'closed'
            WHEN place = 4 AND work_date - best_before > 2
                 OR place = 2 AND work_date - best_before > if(previous_state = 'to_be_actioned', 1, 0) THEN 'past_date'
            WHEN state = 'to_be_checked' AND (syst_stock > 0.1) IS NOT TRUE
                 OR place = 4 AND is_pending AND (syst_stock > 0) IS NOT TRUE THEN 'no_stock'
            WHEN (best_before - work_date <= current_grace) IS NOT TRUE THEN 'outside_grace' END AS reason
FROM compared
LEFT JOIN graces USING (country_code, store_no, task_id, work_date)
LEFT JOIN (SELECT *, true AS shut FROM $closed_days) USING (country_code, store_no, work_date)
WHERE task_id IS NOT NULL AND reason IS NOT NULL

-- The checked workflow's rows of the operations fact.
WITH ordered AS (
    SELECT *, (best_before - work_date)::INT AS days_to_expiry,
           (lag(tool) OVER (PARTITION BY country_code, store_no, task_id, start_date
                            ORDER BY work_date, tool_order, tool, branch, status) = tool) IS TRUE AS is_pending,
           max(tool_order) OVER (PARTITION BY country_code, store_no, task_id, work_date) AS last_order,
           strftime(work_date, '%Y%m%d')::BIGINT * 10 + [3, 4, 4, 5][tool_order - 1] AS sort_key
    FROM $rated_steps WHERE step <> 'expired'
), stated AS (
    SELECT o.*, s.level AS seen_stock, m.level AS mado_stock,
           CASE WHEN 3 IN (tool_order, last_order) THEN 'checked_not_found'
                WHEN step = 'waiting' AND checked_by = 'BBDExpired' THEN 'expired_without_checking'
                ELSE ['to_be_checked', NULL, 'to_be_actioned', 'actioned'][last_order - 1] END AS current_state
    FROM ordered o
    ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'SYST') s
      USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)
    ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'MADO') m
      USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)
    UNION ALL BY NAME
    SELECT country_code, store_no, sub_article_no, best_before, start_date, 'added' AS current_state,
           strftime(missing_date, '%Y%m%d2')::BIGINT AS sort_key
    FROM $missing_events WHERE is_add AND missing_date >= $first_day
), compared AS (
    SELECT *,
           lag(current_state) OVER (PARTITION BY country_code, store_no, sub_article_no, best_before, start_date
                                    ORDER BY sort_key, task_id, tool, branch, status) AS previous_state,
           max(current_state) OVER (PARTITION BY country_code, store_no, task_id, tool,
                                    if(step = 'waiting', last_order, 0)) AS latest_state,
           first_value(seen_stock) OVER (PARTITION BY country_code, store_no, task_id, work_date, current_state
                                         ORDER BY tool_order DESC, tool DESC, branch DESC, status DESC) AS later_stock
    FROM stated
), repaired AS (
    SELECT *, if(step = 'waiting' AND seen_stock <= 0.1 AND later_stock > 0.1, later_stock, seen_stock) AS syst_stock
    FROM compared ANTI JOIN $closed_days USING (country_code, store_no, work_date)
), judged AS (
    SELECT DISTINCT ON (country_code, store_no, task_id, tool, work_date) s.* REPLACE (r.grace_days AS grace_days)
    FROM repaired s JOIN $rule_moves r USING (country_code, store_no, task_id)
    WHERE rule_since <= work_date
      AND CASE step
          WHEN 'waiting' THEN days_to_expiry >= if(previous_state = 'to_be_actioned', -1, 0)
                              AND (syst_stock > 0.1 OR current_state <> 'to_be_checked')
          WHEN 'removed' THEN days_to_expiry >= -2 AND (syst_stock > 0 OR NOT is_pending)
          ELSE true END
    ORDER BY rule_since DESC, r.grace_days DESC NULLS LAST, branch, status
)
SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, work_date, 'checked' AS workflow,
       tool,
       tool || if(is_pending, '_pending', '') AS tool_new, tool_order, last_order, current_state, latest_state, lot_no,
       best_before, best_before AS retro_best_before, date_source, start_date,
       CASE WHEN checked_by = 'missing_bbd_job' THEN 'scheduler_missing_bbd'
            WHEN step = 'waiting' THEN nullif(checked_by, 'BBDStockZero') ELSE checked_by END AS created_by,
       CASE WHEN regexp_matches(actor, '[@ ]') THEN 'User'
            WHEN step = 'waiting' THEN nullif(actor, 'BBDStockZero') ELSE actor END AS user_type,
       days_to_expiry, days_to_execution, if(is_pending, NULL, reaction_time) AS reaction_time, quantity, syst_stock,
       mado_stock,
       (seen_stock - coalesce(mado_stock, 0))::DECIMAL(28, 3) AS available_stock,
       grace_days, department_no, main_group_no, group_no, subgroup_no, article_name, department_name, store_name,
       article_no * 1000000 + variant_no * 1000 + bundle_no AS article_id,
       concat(country_code, store_no, article_no, bundle_no, variant_no) || sub_article_no AS item_key,
       concat(country_code, store_no, task_id, work_date, tool) AS step_key,
       concat(country_code, store_no, task_id) AS work_key,
       work_key || work_date || [NULL, 'bbd_checked', 'bbd_checked', 'bbd_actioned'][tool_order - 1] AS phase_key,
       task_id, check_local AS completed_at,
       [1, 0, 0, NULL][tool_order - 1] AS usage_removed, [NULL, 1, 1, 0][tool_order - 1] AS usage_actioned, sort_key,
       if(step = 'waiting', ['to_be_done', 'bbd_checked_not_found', 'bbd_checked_removed_from_shelf',
                             'bbd_actioned'][last_order - 1],
          NULL) AS open_state,
       CASE step WHEN 'absent' THEN tool
                 WHEN 'removed' THEN if(last_order = 5, 'bbd_removed_and_actioned', 'bbd_removed_and_not_actioned') END
                     AS checked_state
FROM judged
LEFT JOIN articles USING (country_code, article_no)
LEFT JOIN (SELECT country_code, department_no, min(department_name) AS department_name FROM $department_names
           GROUP BY ALL)
  USING (country_code, department_no)
LEFT JOIN (SELECT country_code, store_no, min(store_name) AS store_name FROM $store_names GROUP BY ALL)
  USING (country_code, store_no)
WHERE days_to_expiry <= grace_days

-- The missing-date workflow's rows of the operations fact.
SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, work_date,
       'missing' AS workflow, tool,
       tool AS tool_new, is_add::INT AS tool_order, ends_added::INT AS last_order,
       if(ends_added, 'added', 'to_be_added') AS current_state, current_state AS latest_state, lot_no, best_before,
       retro_best_before, date_source, start_date,
       if(changed_by = 'missing_bbd_job', 'scheduler_missing_bbd', changed_by) AS created_by,
       if(regexp_matches(changed_by, '[@ ]'), 'User', changed_by) AS user_type,
       days_to_expiry, days_to_add AS days_to_execution, if(is_add, NULL, 'Not yet actioned') AS reaction_time,
       quantity, syst_stock, mado_stock, available_stock, grace_days, department_no, main_group_no, group_no,
       subgroup_no,
       article_name, department_name, store_name, article_no * 1000000 + variant_no * 1000 + bundle_no AS article_id,
       concat(country_code, store_no, article_no, bundle_no, variant_no, sub_article_no) AS item_key,
       concat(item_key, coalesce(retro_best_before::TEXT, 'NO_BBD'), work_date, tool) AS step_key,
       concat(country_code, store_no, start_label, article_no, bundle_no, variant_no, sub_article_no) AS work_key,
       item_key || strftime(started_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS phase_key,
       started_at, changed_at, added_directly, 1 - is_add::INT AS usage_added, cart_quantity, day_end_syst_stock,
       day_end_mado_stock,
       (day_end_syst_stock - day_end_mado_stock)::DECIMAL(28, 3) AS day_end_net_stock,
       strftime(work_date, '%Y%m%d1')::BIGINT + is_add::INT AS sort_key,
       if(is_add, NULL, if(ends_added, 'bbd_added', 'to_be_done')) AS open_state
FROM (SELECT *, missing_date AS work_date FROM $missing_events WHERE missing_date >= $first_day)
ANTI JOIN $closed_days USING (country_code, store_no, work_date)
LEFT JOIN articles USING (country_code, article_no)
LEFT JOIN $department_names USING (country_code, department_no)
LEFT JOIN $store_names USING (country_code, store_no)

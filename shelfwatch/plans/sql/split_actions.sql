SELECT country_code, c.store_no, check_id, c.changed_at::DATE AS action_date,
       'bbd_actioned_' || coalesce(action_name, '<unknown>') AS tool, coalesce(r.quantity, c.quantity) AS quantity
FROM $first_done c LEFT JOIN $latest_results r USING (country_code, check_id)
WHERE c.quantity > 0 AND (action_name IS NULL OR r.status = 'DONE')

SELECT l.country_code, l.store_no, l.task_id, l.check_id, l.check_local AS cart_at,
       a.changed_at AS action_at, a.check_user AS action_user,
       if(coalesce(a.changed_at, d.check_local) IS NULL, NULL, greatest(l.check_local, a.changed_at, d.check_local))
           AS closed_at
FROM $ledger_steps l
LEFT JOIN (FROM $check_steps WHERE clock = 'utc' AND kind = 'actioned' AND previous_status = 'OPEN') a
  ON a.country_code = l.country_code AND a.store_no = l.store_no AND a.check_id = l.check_id
 AND a.sales_line = l.sales_line AND a.changed_at >= l.check_local
LEFT JOIN (FROM $ledger_steps WHERE status = 'DONE') d
  ON d.country_code = l.country_code AND d.store_no = l.store_no AND d.task_id = l.task_id
WHERE l.is_removed

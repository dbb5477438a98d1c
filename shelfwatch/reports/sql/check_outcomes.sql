SELECT country_code, store_no, check_id, status, changed_at::DATE AS work_date,
       CASE WHEN status = 'OPEN' THEN if(quantity > 0 AND by_staff AND created_by IS NOT NULL,
                                         'bbd_checked_added_to_cart', NULL)
            WHEN quantity = 0 THEN if(by_staff, 'bbd_checked_not_found', NULL)
            WHEN (quantity > 0) IS NOT TRUE OR check_user IN ('BBDEXPIRED', 'BBDZEROSTOCK') THEN NULL
            WHEN check_user = 'placeholder_for_future_to_be_filled' THEN 'bbd_expired_without_action'
            WHEN check_user IS NULL AND work_date > best_before THEN 'bbd_expired_without_action'
            WHEN check_user IS NOT NULL OR best_before IS NOT NULL THEN 'bbd_actioned' END AS outcome,
       quantity, (best_before - work_date)::INT AS days_to_expiry
FROM (FROM $first_open UNION ALL FROM $first_done)

SELECT country_code, store_no, check_id, step_no, status, quantity, step_at AS check_local, kind,
       previous_status, next_status, next_quantity, if(contains(created_by, 'BBD'), created_by, 'User') AS creator_class
FROM $check_steps WHERE clock = 'local'

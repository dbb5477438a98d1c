-- The window's latest result of each check and action.
SELECT DISTINCT ON (country_code, store_no, check_id, action_name) * FROM action_results
WHERE partition_time >= $first_day
ORDER BY changed_at DESC, list_position(['DONE', 'ERROR', 'PROCESSING', 'OPEN'], status) NULLS LAST,
    quantity DESC NULLS LAST

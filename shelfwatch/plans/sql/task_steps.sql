SELECT country_code, store_no, task_id, work_date, tool, tool_order, quantity, start_date, days_to_execution,
       reaction_time
FROM $rated_steps

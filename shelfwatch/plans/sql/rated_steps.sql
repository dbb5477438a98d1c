-- Every step of the checked workflow with its reaction time, before any reporting filter.
WITH split AS (
    SELECT p.* REPLACE (coalesce(r.quantity, p.quantity) AS quantity),
           plain_tool || if(step = 'actioned', '_' || coalesce(action_name, '<unknown>'), '') AS tool
    FROM $resolved_steps p
    LEFT JOIN $latest_results r ON r.country_code = p.country_code
        AND r.check_id = if(step = 'actioned', p.check_id, NULL)
    WHERE action_name IS NULL OR r.status = 'DONE'
    QUALIFY row_number() OVER (PARTITION BY p.country_code, p.store_no, task_id, work_date, p.status, tool
                               ORDER BY r.store_no = p.store_no DESC, r.store_no) = 1
), started AS (
    SELECT *, CASE WHEN step IN ('waiting', 'removed') THEN min(work_date) OVER task
                   WHEN step = 'actioned' THEN min(work_date) FILTER (step = 'removed') OVER task END AS start_date
    FROM split WINDOW task AS (PARTITION BY country_code, store_no, task_id)
)
SELECT *, if(step = 'waiting', NULL, work_date - start_date)::INT AS days_to_execution,
       100 * days_to_execution / if(grace_days = 0, 1, grace_days) AS percent_used,
       CASE WHEN days_to_execution IS NULL THEN 'Not yet actioned'
            WHEN days_to_execution > grace_days THEN if(checked_by = 'BBDStockZero', 'Zero stock',
                                                        'Expired') || '-no action'
            ELSE if(percent_used <= 33, 'Fast', if(percent_used <= 66, 'Medium', 'Slow')) || ' actioned' END
                AS reaction_time
FROM started

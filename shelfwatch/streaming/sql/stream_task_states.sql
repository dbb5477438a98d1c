WITH steps AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) * FROM $typed_checks WHERE status IN ('OPEN', 'DONE')
    ORDER BY changed_at DESC, status, ingested_at DESC
)
SELECT country_code, store_no, task_id,
       CASE WHEN c.created_by = 'BBDExpired' THEN 'expired_without_checking'
            WHEN c.created_by = 'BBDStockZero' THEN 'zero_stock'
            WHEN c.status = 'OPEN' THEN 'to_be_actioned'
            WHEN c.status = 'DONE' THEN if(c.quantity > 0, 'actioned', 'checked_not_found')
            ELSE if(t.is_deleted, 'deleted', 'to_be_checked') END AS current_state,
       coalesce(c.changed_at, t.changed_at) AS state_at, t.best_before
FROM $final_tasks t FULL JOIN steps c USING (country_code, store_no, task_id)

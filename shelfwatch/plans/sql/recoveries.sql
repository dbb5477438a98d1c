-- For every task version, the step that another check's open cart would give it.
WITH nearest AS (
    SELECT DISTINCT ON (country_code, store_no, t.task_id, t.changed_at, t.ingested_at)
           country_code, store_no, t.task_id, t.changed_at, t.ingested_at, t.local_at, t.changed_by, c AS cart,
           c.local_at >= t.local_at - INTERVAL 1 SECOND AS together
    FROM $typed_tasks t JOIN $typed_checks c USING (country_code, store_no, sub_article_no, best_before)
    WHERE c.partition_time >= $first_day AND c.created_at::DATE <= $last_day
        AND c.local_at <= t.local_at + INTERVAL 1 SECOND
    ORDER BY c.local_at DESC, c.status NULLS FIRST, c.ingested_at DESC, c.changed_at DESC, c.check_id DESC
)
SELECT country_code, store_no, task_id, changed_at, ingested_at,
       if(together, 'OPEN', 'DONE') AS status,
       if(together, cart.check_id, NULL) AS check_id,
       if(together, cart.local_at, local_at) AS check_local,
       if(together, cart.quantity, 0)::DECIMAL(18, 3) AS quantity,
       if(together, cart.created_by, changed_by) AS checked_by,
       cart.created_by AS cart_creator
FROM nearest WHERE cart.status = 'OPEN'

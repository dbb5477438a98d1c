SELECT r.* EXCLUDE (changed_at, ingested_at, cart_creator)
FROM $recoveries r
SEMI JOIN $first_tasks USING (country_code, store_no, task_id, changed_at, ingested_at)
SEMI JOIN (SELECT country_code, store_no, task_id FROM $typed_tasks GROUP BY ALL
           HAVING last(is_deleted ORDER BY changed_at, ingested_at)) USING (country_code, store_no, task_id)
ANTI JOIN $typed_checks USING (country_code, store_no, task_id)

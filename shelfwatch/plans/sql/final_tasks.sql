-- The version that each task is left in.
SELECT * FROM $typed_tasks
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, task_id
                           ORDER BY changed_at DESC, is_deleted DESC NULLS LAST, ingested_at DESC) = 1

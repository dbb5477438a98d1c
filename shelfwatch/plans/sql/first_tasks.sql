-- Each task's first version.
SELECT * FROM $typed_tasks
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, task_id ORDER BY changed_at, ingested_at) = 1

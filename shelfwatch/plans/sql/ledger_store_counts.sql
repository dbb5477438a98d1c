-- The ledger's tasks per store, in all and by how they were checked.
SELECT country_code, store_no, count(DISTINCT task_id) AS tasks,
       count(DISTINCT task_id) FILTER (is_removed) AS removed_tasks,
       count(DISTINCT task_id) FILTER (is_not_found) AS not_found_tasks,
       count(DISTINCT task_id) FILTER (status IS NULL) AS unchecked_tasks
FROM $task_ledger GROUP BY ALL

WITH instants AS (
    SELECT DISTINCT ON (country_code, store_no, task_id, changed_at) * FROM $typed_tasks
    ORDER BY is_deleted DESC NULLS LAST, ingested_at DESC
), starts AS (
    FROM instants
    QUALIFY (best_before, quantity, rule_id, is_deleted) IS DISTINCT FROM
            lag((best_before, quantity, rule_id, is_deleted))
                OVER (PARTITION BY country_code, store_no, task_id ORDER BY changed_at)
)
SELECT country_code, store_no, task_id, (row_number() OVER periods)::INT AS period_no, changed_at AS valid_from,
       lead(changed_at) OVER periods AS valid_to, best_before, quantity, rule_id, is_deleted
FROM starts WINDOW periods AS (PARTITION BY country_code, store_no, task_id ORDER BY changed_at)

-- The window's task versions, each with the ending of its story.
SELECT v.*, f.is_deleted AS last_deleted,
       CASE WHEN f.is_deleted AND f.changed_by = 'BBDStockZero' THEN f.changed_at END AS zero_stock_at,
       v.best_before <= $last_old_date AS is_old,
       v.created_at::DATE BETWEEN $first_day AND $last_day AND v.date_source IS DISTINCT FROM 'MARKDOWN'
           AND v.changed_by IS DISTINCT FROM 'BBD_RULE_REFRESH' AS eligible
FROM $typed_tasks v JOIN $typed_tasks f USING (country_code, store_no, task_id)
WHERE v.local_at IS NOT NULL
  AND least(v.partition_time, f.partition_time) >= $first_day AND v.best_before >= $first_day
      AND f.best_before >= $first_day
  AND (v.best_before <= $last_old_date) = (f.best_before <= $last_old_date)
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, task_id, v.changed_at, v.ingested_at
                           ORDER BY f.changed_at DESC, f.is_deleted DESC NULLS LAST, f.ingested_at DESC) = 1

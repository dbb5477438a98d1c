SELECT country_code, store_no,
       CASE WHEN local_at IS NULL THEN 'unserved_country'
            WHEN best_before IS NULL THEN 'no_best_before'
            WHEN created_at IS NULL THEN 'no_creation_time'
            WHEN year(created_at) BETWEEN 2000 AND 2022 THEN 'legacy_creation'
            WHEN created_at::DATE > $last_day THEN 'created_too_late'
            WHEN sub_article_no IS NULL THEN 'no_listing'
            WHEN is_deleted IS NULL THEN 'no_deleted_flag'
            WHEN quantity < 0 THEN 'negative_quantity'
            WHEN covered THEN 'valid' ELSE 'no_rule' END AS verdict,
       count(*) AS row_count, count(DISTINCT task_id) AS task_count
FROM $typed_tasks
LEFT JOIN (SELECT DISTINCT country_code, store_no, rule_id, created_at, true AS covered FROM $rule_cover)
  USING (country_code, store_no, rule_id, created_at)
GROUP BY ALL

SELECT a.*, task_id, min(best_before) AS best_before
FROM (SELECT DISTINCT country_code, store_no, sub_article_no, changed_at AS answered_at FROM $typed_reports
      WHERE has_bbd = 'YES') a
LEFT JOIN (FROM $typed_tasks WHERE NOT is_deleted AND best_before IS NOT NULL) t
  ON t.country_code = a.country_code AND t.store_no = a.store_no AND t.sub_article_no = a.sub_article_no
 AND t.created_at > answered_at - INTERVAL 2 SECOND AND t.created_at < answered_at + INTERVAL 2 SECOND
GROUP BY ALL

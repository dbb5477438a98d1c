SELECT country_code, store_no, article_no, bundle_no, variant_no, available_stock, max(missing_date) AS last_reported
FROM $current_stock
ANTI JOIN (FROM $final_tasks WHERE NOT is_deleted AND best_before >= $run_date)
  USING (country_code, store_no, article_no, bundle_no, variant_no)
LEFT JOIN (FROM $typed_reports WHERE has_bbd = 'NO') USING (country_code, store_no, article_no, bundle_no, variant_no)
WHERE available_stock > 0.1 GROUP BY ALL

SELECT r.*, task_id, best_before, date_source, quantity
FROM (SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date,
             changed_at
      FROM $typed_reports WHERE has_bbd = 'YES') r
JOIN $entered_lots USING (country_code, store_no, sub_article_no, missing_date, changed_at)

SELECT country_code, store_no, task_id, article_no, best_before, quantity,
       greatest(0, least(quantity, coalesce(syst_stock, 0) - coalesce(sum(quantity) OVER fresher, 0)))::DECIMAL(18, 3)
           AS on_hand,
       (best_before - $run_date)::INT AS days_to_expiry
FROM $final_tasks LEFT JOIN $current_stock USING (country_code, store_no, article_no, bundle_no, variant_no)
WHERE NOT is_deleted AND best_before IS NOT NULL AND quantity > 0
WINDOW fresher AS (PARTITION BY country_code, store_no, article_no, bundle_no, variant_no
                   ORDER BY best_before DESC, task_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

WITH levels AS (
    SELECT country_code, store_no, check_id, c.changed_at::DATE AS work_date,
           last(total_quantity ORDER BY processed_at, sequence_no) FILTER (processed_at <= c.changed_at::DATE)
               AS morning_stock,
           last(total_quantity ORDER BY processed_at, sequence_no) FILTER (processed_at <= c.changed_at) AS check_stock
    FROM $first_checks c
    JOIN $first_tasks USING (country_code, store_no, task_id)
    LEFT JOIN (FROM stock_events WHERE data_group = 'SYST')
      USING (country_code, store_no, article_no, bundle_no, variant_no)
    GROUP BY ALL
)
SELECT *, (morning_stock <= 0.1 AND check_stock > 0.1) IS TRUE AS repaired,
       if(repaired, check_stock, morning_stock) AS syst_stock
FROM levels

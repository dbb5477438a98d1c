-- One system level per item and booking time.
SELECT country_code, store_no, article_no, bundle_no, variant_no, booked_at,
       last(total_quantity ORDER BY sequence_no) AS level
FROM stock_events WHERE data_group = 'SYST' GROUP BY ALL

SELECT DISTINCT ON (country_code, store_no, article_no, bundle_no, variant_no, data_group, booking_date)
       country_code, store_no, article_no, bundle_no, variant_no, data_group, booked_at::DATE AS booking_date,
       total_quantity, booked_at, sequence_no
FROM stock_events WHERE data_group IN ('SYST', 'MADO') ORDER BY booked_at DESC, sequence_no DESC

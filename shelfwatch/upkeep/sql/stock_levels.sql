SELECT country_code, store_no, article_no, bundle_no, variant_no, data_group, booked_at,
       max(s.sequence_no) AS sequence_no, last(s.total_quantity ORDER BY s.sequence_no) AS total_quantity
FROM stock_events s WHERE data_group IN ('SYST', 'MADO') AND partition_time::DATE BETWEEN $first_day AND $last_day
GROUP BY ALL

-- Each item's latest levels.
SELECT country_code, store_no, article_no, bundle_no, variant_no,
       last(total_quantity ORDER BY booked_at, sequence_no) FILTER (data_group = 'SYST') AS syst_stock,
       last(total_quantity ORDER BY booked_at, sequence_no) FILTER (data_group = 'MADO') AS mado_stock,
       (syst_stock - coalesce(mado_stock, 0))::DECIMAL(28, 3) AS available_stock, max(booked_at) AS last_booked_at
FROM stock_events WHERE data_group IN ('SYST', 'MADO') GROUP BY 1, 2, 3, 4, 5

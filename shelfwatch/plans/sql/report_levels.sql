-- Both stock levels at each instant, and each day's end, of an item's reports.
WITH probes AS (
    SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no,
           unnest([changed_at, missing_date + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND]) AS probe_at
    FROM $typed_reports
)
SELECT p.*,
       last(total_quantity ORDER BY booked_at, sequence_no) FILTER (data_group = 'SYST') AS syst_stock,
       max(booked_at) FILTER (data_group = 'SYST') AS syst_booked_at,
       last(total_quantity ORDER BY booked_at, sequence_no) FILTER (data_group = 'MADO') AS mado_stock,
       (syst_stock - coalesce(mado_stock, 0))::DECIMAL(28, 3) AS available_stock
FROM probes p
LEFT JOIN (FROM stock_events WHERE partition_time::DATE BETWEEN $first_day AND $last_day) s
  ON s.country_code = p.country_code AND s.store_no = p.store_no AND s.article_no = p.article_no
 AND s.bundle_no = p.bundle_no AND s.variant_no = p.variant_no
 AND s.booked_at BETWEEN p.probe_at::DATE - INTERVAL 6 MONTH AND p.probe_at
GROUP BY 1, 2, 3, 4, 5, 6

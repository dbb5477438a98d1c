SELECT country_code, store_no, date_trunc('hour', booked_at) AS hour_start, count(*) AS events,
       count(DISTINCT (article_no, bundle_no, variant_no)) AS items,
       count(*) FILTER (data_group = 'SYST' AND total_quantity <= 0.1) AS emptied
FROM (SELECT DISTINCT * FROM stock_events) WHERE processed_at <= booked_at + INTERVAL 24 HOUR GROUP BY ALL

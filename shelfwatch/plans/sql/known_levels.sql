-- The stock series as the checked workflow sees it: by processing time on the stock clock.
SELECT country_code, store_no, article_no, bundle_no, variant_no, data_group,
       date_trunc('second', timezone('Europe/Amsterdam', timezone('UTC', processed_at))) AS probe_at,
       last(total_quantity ORDER BY sequence_no) AS level
FROM stock_events WHERE partition_time >= $first_day GROUP BY ALL

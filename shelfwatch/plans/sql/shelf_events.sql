-- The events of episodes for which goods were on the shelf, with their stock and the rank of their bookings.
WITH booked AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, missing_date,
           max(booked_at) FILTER (data_group = 'SYST') AS syst_at,
           max(booked_at) FILTER (data_group = 'MADO') AS mado_at
    FROM $stock_at_day_end JOIN stock_events USING (country_code, store_no, article_no, bundle_no, variant_no)
    WHERE partition_time::DATE BETWEEN $first_day AND $last_day
      AND booked_at::DATE BETWEEN missing_date - INTERVAL 6 MONTH AND missing_date
    GROUP BY ALL
)
SELECT e.*, s.syst_stock, s.mado_stock, s.available_stock, d.available_stock AS day_end_stock,
       d.syst_stock AS day_end_syst_stock, d.mado_stock AS day_end_mado_stock, d.in_stock,
       if(has_bbd = 'NO', c.cart_quantity, NULL) AS cart_quantity,
       if(afresh, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), start_date::TEXT) AS start_label,
       rank() OVER (PARTITION BY country_code, store_no, article_no, bundle_no, variant_no, changed_at
                    ORDER BY syst_at DESC NULLS LAST, mado_at DESC NULLS LAST) AS freshness
FROM $episode_events e
JOIN $stock_at_report s USING (country_code, store_no, article_no, bundle_no, variant_no, changed_at)
JOIN $stock_at_day_end d USING (country_code, store_no, article_no, bundle_no, variant_no, missing_date)
LEFT JOIN $cart_quantity_at_report c USING (country_code, store_no, sub_article_no, changed_at)
LEFT JOIN booked USING (country_code, store_no, article_no, bundle_no, variant_no, missing_date)
WHERE added_that_day OR has_bbd = 'NO' AND s.syst_stock - c.cart_quantity > 0

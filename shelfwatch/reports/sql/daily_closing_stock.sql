WITH item_days AS (
    SELECT i.* EXCLUDE (first_booking), calendar_date AS stock_date,
           calendar_date + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS booked_at
    FROM (SELECT country_code, store_no, article_no, bundle_no, variant_no, min(booked_at)::DATE AS first_booking
          FROM $system_levels GROUP BY ALL) i
    JOIN calendar_days ON calendar_date BETWEEN first_booking AND $last_day
)
SELECT country_code, store_no, stock_date, count(level) AS items_known, count(*) FILTER (level > 0.1) AS items_in_stock,
       coalesce(sum(level), 0)::DECIMAL(28, 3) AS total_stock
FROM item_days ASOF JOIN $system_levels USING (country_code, store_no, article_no, bundle_no, variant_no, booked_at)
GROUP BY ALL

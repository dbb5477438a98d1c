SELECT country_code, store_no, data_group, booked_at::DATE AS booking_date, count(*) AS events,
       count(*) - count(total_quantity) AS null_levels, max(processed_at) AS last_processed_at
FROM (SELECT DISTINCT * FROM stock_events) GROUP BY ALL

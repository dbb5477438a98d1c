SELECT country_code, store_no, calendar_date AS work_date, count(*) AS open_carts,
       sum(o.quantity)::DECIMAL(28, 3) AS open_quantity,
       max(calendar_date - o.local_at::DATE)::INT AS oldest_days
FROM $first_open o
LEFT JOIN $first_done d USING (country_code, store_no, check_id)
JOIN calendar_days ON calendar_date BETWEEN o.local_at::DATE AND least(d.local_at::DATE - 1, $last_day)
WHERE o.quantity > 0
GROUP BY ALL

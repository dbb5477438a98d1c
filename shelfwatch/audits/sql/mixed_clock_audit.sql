SELECT country_code, date_trunc('month', o.changed_at)::DATE AS cart_month, count(*) AS actions,
       count(*) FILTER (d.changed_at < o.local_at) AS lost_actions,
       coalesce(sum(o.quantity) FILTER (d.changed_at < o.local_at), 0)::DECIMAL(28, 3) AS lost_quantity,
       count(*) FILTER (d.local_at::DATE <> d.changed_at::DATE) AS shifted_day
FROM $first_open o JOIN $first_done d USING (country_code, store_no, check_id)
WHERE o.local_at IS NOT NULL AND o.quantity > 0 AND d.quantity > 0 AND d.changed_at >= o.changed_at
GROUP BY ALL

SELECT country_code, store_no, local_at::DATE AS work_date, count(*) FILTER (status = 'OPEN') AS carted,
       count(*) FILTER (quantity = 0) AS not_found, count(*) FILTER (status = 'DONE' AND quantity > 0) AS actioned,
       sum(if(status = 'DONE', quantity, 0))::DECIMAL(28, 3) AS actioned_quantity
FROM (SELECT DISTINCT country_code, store_no, check_id, changed_at, local_at, status, quantity FROM $typed_checks)
WHERE local_at IS NOT NULL AND (status = 'OPEN' AND quantity > 0 OR status = 'DONE' AND quantity >= 0)
GROUP BY ALL

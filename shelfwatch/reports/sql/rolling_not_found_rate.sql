WITH kept AS (
    SELECT country_code, store_no, changed_at::DATE AS work_date, status = 'DONE' AS absent
    FROM $first_checks WHERE by_staff AND (status = 'OPEN' AND quantity > 0 OR status = 'DONE' AND quantity = 0)
)
SELECT d.*, count(*) FILTER (k.store_no = d.store_no) AS checks_28d,
       count(*) FILTER (k.store_no = d.store_no AND absent) AS not_found_28d,
       not_found_28d / checks_28d AS store_rate, count(*) FILTER (absent) / count(*) AS country_rate
FROM (SELECT DISTINCT country_code, store_no, work_date FROM kept) d
JOIN kept k ON k.country_code = d.country_code AND k.work_date BETWEEN d.work_date - 27 AND d.work_date
GROUP BY 1, 2, 3

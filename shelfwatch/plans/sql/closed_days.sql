-- Each day on which a store is shut.
SELECT DISTINCT country_code, store_no, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS work_date
FROM store_closures WHERE start_date <= end_date

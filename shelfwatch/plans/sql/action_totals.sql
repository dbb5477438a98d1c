WITH done AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, store_no, check_id, action_name, changed_at, quantity)
               AS copy_no
    FROM action_results WHERE status = 'DONE' AND partition_time >= $first_day
)
SELECT country_code, store_no, check_id, round(sum(quantity), 2)::DECIMAL(28, 2) AS logged_quantity,
       round(sum(quantity) FILTER (copy_no = 1), 2)::DECIMAL(28, 2) AS distinct_quantity,
       count(DISTINCT action_name) AS action_count
FROM done GROUP BY ALL

WITH levels AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, data_group, booked_at,
           last(total_quantity ORDER BY sequence_no) AS level
    FROM stock_events WHERE data_group IN ('SYST', 'MADO') GROUP BY ALL
), spans AS (
    SELECT *, least(lead(booked_at)
                    OVER (PARTITION BY country_code, store_no, article_no, bundle_no, variant_no, data_group
                                          ORDER BY booked_at), $run_date::TIMESTAMP) AS held_until
    FROM levels
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', booked_at), held_until, INTERVAL 1 MONTH)) AS month_start
    FROM spans WHERE level IS NOT NULL
), pieces AS (
    SELECT *, epoch_us(least(held_until, month_start + INTERVAL 1 MONTH)) - epoch_us(greatest(booked_at, month_start))
               AS micros FROM months
)
SELECT country_code, store_no, article_no, bundle_no, variant_no, data_group, month_start::DATE AS stock_month,
       sum(micros) / 3600e6 AS known_hours, sum(greatest(level, 0)::DOUBLE * micros) / sum(micros) AS mean_level
FROM pieces WHERE micros > 0 GROUP BY ALL

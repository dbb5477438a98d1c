SELECT country_code, store_no, article_no, bundle_no, variant_no,
       (sum(count(*)) OVER (PARTITION BY country_code))::BIGINT AS country_rows, count(*) AS approx_rows
FROM stock_events GROUP BY 1, 2, 3, 4, 5
QUALIFY approx_rows * 100 >= country_rows

WITH keyed AS (
    SELECT 'tasks' AS log_name, country_code, unnest(['item', 'listing', 'shelf_date', 'rule']) AS key_name,
           unnest([json_array(store_no, article_no, bundle_no, variant_no), json_array(store_no, sub_article_no),
                   json_array(store_no, sub_article_no, best_before), json_array(rule_id)]) AS key_value
    FROM task_versions
    UNION ALL SELECT 'checks', country_code, unnest(['check', 'listing', 'shelf_date']),
           unnest([json_array(store_no, check_id), json_array(store_no, sub_article_no),
                   json_array(store_no, sub_article_no, best_before)])
    FROM check_versions
    UNION ALL SELECT 'reports', country_code, unnest(['item', 'listing']),
           unnest([json_array(store_no, article_no, bundle_no, variant_no), json_array(store_no, sub_article_no)])
    FROM missing_reports
    UNION ALL SELECT 'stock', country_code, 'item', json_array(store_no, article_no, bundle_no, variant_no)
    FROM stock_events
), sizes AS (
    SELECT log_name, key_name, country_code, count(*) AS key_rows,
           cume_dist() OVER (PARTITION BY log_name, key_name, country_code ORDER BY count(*)) AS covered
    FROM keyed GROUP BY log_name, key_name, country_code, key_value
)
SELECT log_name, key_name, country_code, count(*) AS key_count, sum(key_rows)::BIGINT AS row_count,
       min(key_rows) FILTER (covered >= 0.5) AS median_key_rows, min(key_rows) FILTER (covered >= 0.99) AS p99_key_rows,
       max(key_rows) AS largest_key_rows, max(key_rows) / sum(key_rows) AS largest_key_share
FROM sizes GROUP BY ALL

WITH days AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date,
           max(changed_at) AS reported_at
    FROM $typed_reports WHERE has_bbd = 'NO' AND partition_time >= $first_day GROUP BY ALL
), stocked AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date,
           last(total_quantity ORDER BY booked_at, sequence_no)
               FILTER (booked_at BETWEEN reported_at::DATE - INTERVAL 6 MONTH AND reported_at) AS syst_stock
    FROM days LEFT JOIN (FROM stock_events WHERE data_group = 'SYST' AND partition_time >= $first_day)
      USING (country_code, store_no, article_no, bundle_no, variant_no)
    GROUP BY ALL
), tasks AS (
    SELECT DISTINCT ON (country_code, store_no, task_id) *, changed_at::DATE AS missing_date,
           date_source IN ('MARKDOWN', 'MMSSTORE', 'MMSSTORE_INITIAL_LOAD') AS automatic
    FROM $typed_tasks WHERE partition_time >= $first_day ORDER BY changed_at DESC, ingested_at DESC
), findings AS (
    SELECT country_code, store_no, task_id,
           last(status = 'DONE' AND quantity = 0 ORDER BY changed_at, ingested_at) AS absent
    FROM $typed_checks WHERE partition_time >= $first_day GROUP BY ALL
), actions AS (
    SELECT country_code, store_no, check_id AS task_id, sum(quantity)::DECIMAL(28, 3) AS action_total
    FROM action_results WHERE status = 'DONE' AND partition_time >= $first_day GROUP BY ALL
)
SELECT stocked.* EXCLUDE (syst_stock), task_id, syst_stock, action_total,
       (absent IS NOT TRUE AND if(action_total IS NULL, is_deleted AND NOT automatic,
                                  round(action_total, 2) = round(syst_stock, 2))) IS TRUE AS tag_2,
       (automatic IS NOT TRUE OR absent OR round(action_total, 2) <> round(syst_stock, 2)
        AND date_source <> 'MARKDOWN') IS TRUE AS tag_3
FROM stocked
LEFT JOIN tasks USING (country_code, store_no, sub_article_no, missing_date)
LEFT JOIN findings USING (country_code, store_no, task_id)
LEFT JOIN actions USING (country_code, store_no, task_id)

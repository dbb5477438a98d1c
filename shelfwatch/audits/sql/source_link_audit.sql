WITH stocked AS (
    SELECT (country_code, store_no, article_no, bundle_no, variant_no) FROM stock_events WHERE data_group = 'SYST'
), subjects AS (
    SELECT country_code, store_no, 'check_to_task' AS link, check_id AS subject,
           (country_code, store_no, check_id) IN (SELECT (country_code, store_no, task_id) FROM task_versions) AS linked
    FROM check_versions
    UNION
    SELECT country_code, store_no, 'result_to_check', check_id,
           (country_code, store_no, check_id) IN (SELECT (country_code, store_no, check_id) FROM check_versions)
    FROM action_results
    UNION
    SELECT country_code, store_no, link, concat_ws('/', article_no, bundle_no, variant_no),
           (country_code, store_no, article_no, bundle_no, variant_no) IN (FROM stocked)
    FROM (SELECT *, 'task_to_stock' AS link FROM task_versions UNION ALL BY NAME SELECT *, 'report_to_stock' AS link
          FROM missing_reports)
    UNION
    SELECT country_code, store_no, 'task_to_article', article_no::TEXT,
           (country_code, article_no) IN (SELECT (country_code, article_no) FROM articles)
    FROM task_versions
)
SELECT country_code, store_no, link, count(*) AS subjects, count(*) FILTER (NOT linked) AS orphans FROM subjects
GROUP BY ALL

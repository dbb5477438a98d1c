WITH keyed AS (
    SELECT country_code, concat(country_code, store_no, article_no, bundle_no, variant_no) || sub_article_no
               AS item_key,
           count(*) OVER (PARTITION BY country_code, item_key) AS sharing
    FROM (SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no
          FROM (FROM task_versions UNION ALL BY NAME FROM missing_reports))
)
SELECT country_code, count(*) AS items, count(DISTINCT item_key) AS item_keys,
       count(*) - count(item_key) AS keyless_items, count(item_key) FILTER (sharing > 1) AS colliding_items
FROM keyed GROUP BY ALL

WITH reports AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at, has_bbd,
           max(partition_time) AS last_arrival
    FROM $typed_reports GROUP BY ALL
), sightings AS (
    SELECT *, 'covered' AS seen FROM $typed_reports
    SEMI JOIN $rule_cover USING (country_code, store_no, rule_id, created_at)
    UNION ALL BY NAME SELECT *, 'clean' AS seen FROM $clean_missing_reports
    UNION ALL BY NAME SELECT *, 'YES' AS has_bbd, 'event' AS seen FROM $added_dates
    UNION ALL BY NAME (SELECT DISTINCT ON (country_code, store_no, sub_article_no, changed_at) *, 'event' AS seen
                       FROM $clean_missing_reports WHERE has_bbd = 'NO' ORDER BY ALL NULLS FIRST)
    UNION ALL BY NAME SELECT *, 'staffed' AS seen FROM $episode_events
    UNION ALL BY NAME SELECT *, 'on shelf' AS seen FROM $shelf_events
    UNION ALL BY NAME SELECT *, 'freshest' AS seen FROM $shelf_events WHERE freshness = 1
    UNION ALL BY NAME SELECT *, 'kept' AS seen FROM $missing_events
), trails AS (
    SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at,
           [has_bbd] AS answer, list(DISTINCT seen) AS trail
    FROM sightings GROUP BY ALL
)
SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at, has_bbd,
       CASE WHEN country_code NOT IN (SELECT country_code FROM country_zones) THEN 'unserved'
            WHEN missing_date < $first_day OR last_arrival < $first_day THEN 'before_window'
            WHEN trail IS NULL OR 'covered' NOT IN trail THEN 'no_rule'
            WHEN 'clean' NOT IN trail THEN 'cleaned'
            WHEN 'event' NOT IN trail THEN if(has_bbd = 'YES', 'no_lot', 'same_instant')
            WHEN 'staffed' NOT IN trail THEN 'date_source'
            WHEN 'on shelf' NOT IN trail THEN 'no_stock'
            WHEN 'freshest' NOT IN trail THEN 'superseded'
            WHEN 'kept' NOT IN trail THEN 'sold_out'
            WHEN is_closed THEN 'closed' END AS reason
FROM (SELECT *, [has_bbd] AS answer FROM reports)
LEFT JOIN trails
  USING (country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at, answer)
LEFT JOIN (SELECT country_code, store_no, work_date AS missing_date, true AS is_closed FROM $closed_days)
  USING (country_code, store_no, missing_date)
WHERE reason IS NOT NULL

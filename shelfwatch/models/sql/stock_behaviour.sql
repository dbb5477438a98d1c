-- The features by which items are put into segments.
SELECT country_code, store_no, article_no, bundle_no, variant_no, ln(count(*)) AS log_events,
       ln(1 + avg(greatest(level, 0))) AS log_level, avg((level <= 0.1)::INT) AS empty_share
FROM $system_levels WHERE level IS NOT NULL GROUP BY ALL

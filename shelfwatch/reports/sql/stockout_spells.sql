WITH runs AS (
    SELECT *, count(*) FILTER (level > 0.1) OVER item AS refills, lead(booked_at) OVER item AS next_at
    FROM $system_levels WHERE level IS NOT NULL
    WINDOW item AS (PARTITION BY country_code, store_no, article_no, bundle_no, variant_no ORDER BY booked_at)
)
SELECT country_code, store_no, article_no, bundle_no, variant_no, min(booked_at) AS out_from,
       last(next_at ORDER BY booked_at) AS out_until, count(*) AS events, min(level) AS lowest_level
FROM runs WHERE level <= 0.1 GROUP BY country_code, store_no, article_no, bundle_no, variant_no, refills

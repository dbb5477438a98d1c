WITH states AS (
    SELECT DISTINCT ON (country_code, store_no, check_id) * FROM $typed_checks
    ORDER BY changed_at DESC, status NULLS FIRST, ingested_at DESC
)
SELECT country_code, store_no, sub_article_no, count(*) AS open_carts,
       sum(coalesce(quantity, 0))::DECIMAL(28, 3) AS cart_quantity, min(best_before) AS earliest_best_before
FROM states WHERE status = 'OPEN' AND sub_article_no IS NOT NULL GROUP BY ALL

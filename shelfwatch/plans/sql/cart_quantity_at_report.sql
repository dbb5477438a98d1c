WITH moments AS (
    SELECT DISTINCT country_code, store_no, sub_article_no, changed_at FROM $typed_reports WHERE has_bbd = 'NO'
), held AS (
    SELECT DISTINCT ON (m, check_id) m.*, check_id, if(status = 'DONE', 0, quantity) AS quantity
    FROM moments m JOIN $typed_checks c USING (country_code, store_no, sub_article_no)
    WHERE c.created_at >= $first_day AND c.changed_at <= m.changed_at
    ORDER BY c.changed_at DESC, status NULLS FIRST, ingested_at DESC
)
SELECT country_code, store_no, sub_article_no, changed_at,
       if(count(check_id) = 0, 0, sum(quantity))::DECIMAL(28, 3) AS cart_quantity, count(check_id) AS checks_seen
FROM moments LEFT JOIN held USING (country_code, store_no, sub_article_no, changed_at)
GROUP BY ALL

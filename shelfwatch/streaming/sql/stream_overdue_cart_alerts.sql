WITH carts AS (
    SELECT country_code, store_no, check_id, o.changed_at AS opened_at, o.quantity,
           (o.best_before + 1)::TIMESTAMP AS deadline,
           min(v.changed_at) FILTER (v.status = 'DONE' AND v.changed_at >= o.changed_at) AS closed_at
    FROM $first_open o JOIN $typed_checks v USING (country_code, store_no, check_id)
    WHERE o.quantity > 0 GROUP BY ALL
)
FROM carts WHERE coalesce(closed_at, (SELECT max(changed_at) FROM $typed_checks)) >= deadline

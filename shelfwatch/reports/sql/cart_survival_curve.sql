WITH carts AS (
    SELECT o.country_code, min(d.changed_at) IS NOT NULL AS is_closed,
           (coalesce(min(d.changed_at)::DATE, $last_day) - o.changed_at::DATE)::INT AS age
    FROM $first_open o
    LEFT JOIN (FROM $typed_checks WHERE status = 'DONE' AND changed_at::DATE <= $last_day) d
      ON d.country_code = o.country_code AND d.store_no = o.store_no AND d.check_id = o.check_id
          AND d.changed_at >= o.changed_at
    WHERE o.changed_at::DATE <= $last_day
    GROUP BY o.country_code, o.store_no, o.check_id, o.changed_at
), ages AS (
    SELECT country_code, age_days, count(*) AS at_risk, count(*) FILTER (is_closed AND age = age_days) AS closed
    FROM (SELECT DISTINCT country_code, age AS age_days FROM carts) JOIN carts USING (country_code)
    WHERE age >= age_days GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY country_code ORDER BY age_days) AS still_open FROM ages

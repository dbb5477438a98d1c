-- First versions in served countries, with the greatest grace and the due day.
SELECT t.*, g.grace_days,
       CASE WHEN t.best_before - g.grace_days::INT IS NOT NULL
            THEN greatest(t.local_at::DATE, t.best_before - g.grace_days::INT) END AS due_date
FROM $first_tasks t
LEFT JOIN (SELECT country_code, store_no, rule_id, created_at, max(grace_days) AS grace_days FROM $rule_cover
           GROUP BY ALL) g
  USING (country_code, store_no, rule_id, created_at)
WHERE t.local_at IS NOT NULL

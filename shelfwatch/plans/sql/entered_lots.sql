-- For each listing, day and instant of a YES report, the task versions that were entered with it.
SELECT m.*, task_id, best_before, date_source, nullif(quantity, 0) AS quantity, lot_no
FROM (SELECT DISTINCT country_code, store_no, sub_article_no, missing_date, changed_at FROM $typed_reports
      WHERE has_bbd = 'YES') m
JOIN $typed_tasks t USING (country_code, store_no, sub_article_no)
WHERE abs(epoch_ms(t.created_at) - epoch_ms(m.changed_at)) < 2000 AND t.changed_at::DATE = m.missing_date
  AND NOT is_deleted AND partition_time >= $first_day
  AND created_at::DATE <= $last_day AND year(created_at) NOT BETWEEN 2000 AND 2022
  AND changed_by IS DISTINCT FROM 'BBD_RULE_REFRESH'
  AND (created_by || changed_by IS NULL OR 'BBDExpired' NOT IN (created_by, changed_by))

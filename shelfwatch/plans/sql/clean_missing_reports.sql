WITH usable AS (
    SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at,
           has_bbd, rule_id, created_at, created_by, changed_by, department_no, main_group_no, group_no, subgroup_no
    FROM $typed_reports
    SEMI JOIN country_zones USING (country_code)
    SEMI JOIN $rule_cover USING (country_code, store_no, rule_id, created_at)
    WHERE partition_time >= $first_day AND created_at::DATE <= $last_day AND year(created_at) NOT BETWEEN 2000 AND 2022
      AND (changed_by IN ('BBDStockZero', 'BBD_RULE_REFRESH')) IS NOT TRUE
)
SELECT * FROM usable
SEMI JOIN (SELECT country_code, store_no, sub_article_no, missing_date, changed_at, max(has_bbd) AS has_bbd FROM usable
           GROUP BY ALL)
  USING (country_code, store_no, sub_article_no, missing_date, changed_at, has_bbd)
WHERE has_bbd = 'YES' OR has_bbd = 'NO' AND created_by <> 'BBDStockZero'

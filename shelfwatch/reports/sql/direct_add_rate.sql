WITH verdicts AS (
    SELECT country_code, store_no, missing_date, string_agg(DISTINCT has_bbd, ' ' ORDER BY has_bbd) AS said
    FROM $typed_reports
    WHERE has_bbd IN ('NO', 'YES') AND (changed_by IN ('BBDStockZero', 'BBD_RULE_REFRESH')) IS NOT TRUE
    GROUP BY country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date
)
SELECT country_code, store_no, date_trunc('month', missing_date)::DATE AS report_month, count(*) AS cases,
       count(*) FILTER (said = 'YES') AS direct_adds, count(*) FILTER (said = 'NO YES') AS answered,
       count(*) FILTER (said = 'NO') AS unanswered,
       direct_adds / cases AS direct_rate, answered / nullif(answered + unanswered, 0) AS answer_rate
FROM verdicts GROUP BY 1, 2, 3

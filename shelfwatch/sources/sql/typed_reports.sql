-- Missing-date reports with parsed times.
SELECT * REPLACE (missing_date::DATE AS missing_date, created_at::TIMESTAMP AS created_at,
                  changed_at::TIMESTAMP AS changed_at, ingested_at::TIMESTAMP AS ingested_at)
FROM missing_reports

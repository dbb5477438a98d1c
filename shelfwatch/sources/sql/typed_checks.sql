-- Check versions with parsed times and their task's id; local_at is null outside the served countries.
SELECT v.* REPLACE (best_before::DATE AS best_before, created_at::TIMESTAMP AS created_at,
                    changed_at::TIMESTAMP AS changed_at, ingested_at::TIMESTAMP AS ingested_at),
       check_id AS task_id,
       coalesce(created_by NOT IN ('BBDExpired', 'BBDStockZero'), true) AS by_staff,
       date_trunc('second', timezone(z.time_zone, timezone('UTC', v.changed_at::TIMESTAMP))) AS local_at
FROM check_versions v LEFT JOIN country_zones z USING (country_code)

-- Task versions with parsed times; local_at is null outside the served countries.
SELECT v.* REPLACE (best_before::DATE AS best_before, created_at::TIMESTAMP AS created_at,
                    changed_at::TIMESTAMP AS changed_at, ingested_at::TIMESTAMP AS ingested_at),
       date_trunc('second', timezone(z.time_zone, timezone('UTC', v.changed_at::TIMESTAMP))) AS local_at
FROM task_versions v LEFT JOIN country_zones z USING (country_code)

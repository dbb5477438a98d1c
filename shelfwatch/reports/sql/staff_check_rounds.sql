WITH paused AS (
    SELECT *, changed_at - lag(changed_at)
               OVER (PARTITION BY country_code, store_no, created_by ORDER BY changed_at) AS pause
    FROM $first_checks WHERE NOT contains(created_by, 'BBD')
), toured AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
               OVER (PARTITION BY country_code, store_no, created_by ORDER BY changed_at) AS tour
    FROM paused
)
SELECT country_code, store_no, created_by, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS checks, count(*) FILTER (status = 'DONE' AND quantity = 0) AS not_found
FROM toured GROUP BY country_code, store_no, created_by, tour

-- The meaningful steps of each check, once on the store's clock and once on UTC.
WITH timed AS (
    SELECT *, 'local' AS clock, local_at AS step_at FROM $typed_checks
    WHERE local_at IS NOT NULL AND partition_time >= $first_day AND created_at::DATE <= $last_day
    UNION ALL
    SELECT *, 'utc', changed_at FROM $typed_checks WHERE partition_time::DATE BETWEEN $first_day AND $last_day
), per_status AS (
    SELECT DISTINCT ON (clock, country_code, store_no, check_id, status) *,
           CASE WHEN status = 'DONE' AND quantity > 0 THEN 'actioned'
                WHEN status = 'DONE' AND quantity = 0 OR status = 'OPEN' THEN 'checked' END AS kind
    FROM timed ORDER BY step_at, ingested_at, changed_at
), per_day AS (
    SELECT DISTINCT ON (clock, country_code, store_no, check_id, step_at::DATE, kind) *
    FROM per_status ORDER BY step_at DESC, ingested_at DESC, changed_at DESC
)
SELECT *, (row_number() OVER steps)::INT AS step_no, lag(status) OVER steps AS previous_status,
       lead(status) OVER steps AS next_status, lead(quantity) OVER steps AS next_quantity
FROM per_day
WINDOW steps AS (PARTITION BY clock, country_code, store_no, check_id ORDER BY step_at, ingested_at, changed_at)

-- Each check's first OPEN version.
SELECT * FROM $typed_checks WHERE status = 'OPEN'
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, check_id ORDER BY changed_at, ingested_at) = 1

-- Each check's first DONE version.
SELECT * FROM $typed_checks WHERE status = 'DONE'
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, check_id ORDER BY changed_at, ingested_at) = 1

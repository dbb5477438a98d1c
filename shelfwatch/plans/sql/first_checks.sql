-- Each check's first version.
SELECT * FROM $typed_checks
QUALIFY row_number() OVER (PARTITION BY country_code, store_no, check_id ORDER BY changed_at, ingested_at) = 1

-- The dashboard's distinct names for each store.
SELECT DISTINCT country_code, store_no, printf('%02d. ', store_no) || store_desc AS store_name FROM store_labels

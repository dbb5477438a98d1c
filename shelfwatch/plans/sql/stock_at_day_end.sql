SELECT country_code, store_no, article_no, bundle_no, variant_no, probe_at::DATE AS missing_date,
       syst_stock, mado_stock, available_stock, (available_stock > 0.1) IS TRUE AS in_stock
FROM $report_levels WHERE probe_at::TIME = TIME '23:59:59.999999'

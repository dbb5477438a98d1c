SELECT * RENAME (probe_at AS changed_at) FROM $report_levels
SEMI JOIN (SELECT *, changed_at AS probe_at FROM $typed_reports)
  USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)

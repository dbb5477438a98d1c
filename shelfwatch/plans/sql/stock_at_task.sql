WITH probes AS (
    SELECT country_code, store_no, task_id, article_no, bundle_no, variant_no,
           coalesce(c.local_at, timezone('UTC', timezone('Europe/Bucharest', due_date + INTERVAL 1 MICROSECOND)))
               AS probe_at
    FROM $due_tasks LEFT JOIN $first_checks c USING (country_code, store_no, task_id)
)
SELECT country_code, store_no, task_id, p.probe_at, s.level AS syst_stock, m.level AS mado_stock,
       (s.level - coalesce(m.level, 0))::DECIMAL(28, 3) AS available_stock
FROM probes p
ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'SYST') s
  USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)
ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'MADO') m
  USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)

SELECT country_code, store_no, task_id, work_date, status, branch, plain_tool AS tool, article_no, bundle_no,
       variant_no, sub_article_no, check_id, checked_by AS creator, check_local AS step_at, best_before, quantity,
       s.level AS syst_stock, m.level AS mado_stock,
       (s.level - coalesce(m.level, 0))::DECIMAL(28, 3) AS available_stock, grace_days, department_no
FROM $resolved_steps
ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'SYST') s
  USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)
ASOF LEFT JOIN (FROM $known_levels WHERE data_group = 'MADO') m
  USING (country_code, store_no, article_no, bundle_no, variant_no, probe_at)

SELECT country_code, store_no, task_id, sub_article_no, rule_id, best_before, quantity, changed_at
FROM $final_tasks WHERE is_deleted IS NOT TRUE

-- The events of the missing-date table, once per covering rule row.
WITH kept AS (
    SELECT * EXCLUDE (freshness, in_stock) FROM $shelf_events WHERE freshness = 1 AND (is_add OR in_stock)
), judged AS (
    SELECT *, (bool_and(is_add) OVER episode_day)::INT AS added_directly, bool_or(is_add)
               OVER episode_day AS ends_added,
           max(best_before) OVER (PARTITION BY country_code, store_no, sub_article_no, start_label) AS retro_best_before
    FROM kept
    WINDOW episode_day AS (PARTITION BY country_code, store_no, article_no, bundle_no, variant_no, sub_article_no,
                           missing_date, started_at)
)
SELECT e.* REPLACE (coalesce(e.department_no, r.department_no) AS department_no,
                    coalesce(e.main_group_no, r.main_group_no) AS main_group_no,
                    coalesce(e.group_no, r.group_no) AS group_no,
                    coalesce(e.subgroup_no, r.subgroup_no) AS subgroup_no),
       grace_days, if(is_add, missing_date - start_date, NULL)::INT AS days_to_add,
       (best_before - missing_date)::INT AS days_to_expiry
FROM judged e JOIN $rule_cover r USING (country_code, store_no, rule_id, created_at)

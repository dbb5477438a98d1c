SELECT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date, changed_at, tool,
       best_before, date_source, quantity, episode_no, started_at, start_date, added_that_day
FROM $episode_events

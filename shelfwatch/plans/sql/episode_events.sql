-- The events that episodes keep, with all columns of their reports.
WITH events AS (
    (SELECT DISTINCT ON (country_code, store_no, sub_article_no, changed_at) * FROM $clean_missing_reports
     WHERE has_bbd = 'NO'
     ORDER BY ALL NULLS FIRST)
    UNION ALL BY NAME
    FROM $clean_missing_reports JOIN $entered_lots
      USING (country_code, store_no, sub_article_no, missing_date, changed_at)
    WHERE has_bbd = 'YES'
), placed AS (
    SELECT *, best_before IS NOT NULL AS is_add, (country_code, store_no, article_no, bundle_no, variant_no) AS item,
           row_number() OVER (ORDER BY changed_at, missing_date, best_before NULLS FIRST, date_source NULLS FIRST,
                                       quantity NULLS FIRST, created_at, rule_id, has_bbd, created_by NULLS FIRST,
                                       changed_by NULLS FIRST, department_no NULLS FIRST, main_group_no NULLS FIRST,
                                       group_no NULLS FIRST, subgroup_no NULLS FIRST, lot_no NULLS FIRST) AS place
    FROM events
), flagged AS (
    SELECT *, is_add AND (lead(is_add) OVER listing AND lead(missing_date) OVER listing = missing_date) IS NOT TRUE
               AS closes,
           (is_add AND lag(missing_date) OVER listing <> missing_date) IS TRUE AS afresh
    FROM placed WINDOW listing AS (PARTITION BY item, sub_article_no ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (closes)
               OVER (PARTITION BY item, sub_article_no ORDER BY place) - closes::INT AS episode_no
    FROM flagged
), described AS (
    SELECT *, if(is_add, 'bbd_added', 'bbd_missing') AS tool,
           arg_min(changed_at, place) OVER episode AS started_at,
           if(afresh, created_at::DATE, arg_min(missing_date, place) OVER episode) AS start_date,
           bool_or(is_add) OVER (PARTITION BY item, episode_no, missing_date) AS added_that_day,
           if(bool_or(date_source = 'BbdCheck') OVER episode, 'BbdCheck', max(date_source) OVER episode)
               AS episode_source
    FROM numbered WINDOW episode AS (PARTITION BY item, episode_no)
)
SELECT * EXCLUDE (item) FROM described
WHERE NOT added_that_day
   OR episode_source IS NOT NULL
      AND NOT list_has_any([episode_source, date_source], ['MMSSTORE', 'MMSSTORE_INITIAL_LOAD', 'MARKDOWN'])

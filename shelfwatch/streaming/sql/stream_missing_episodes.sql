WITH events AS (
    SELECT country_code, store_no, sub_article_no, changed_at, missing_date, max(has_bbd) = 'YES' AS is_add
    FROM $typed_reports WHERE has_bbd IN ('NO', 'YES') GROUP BY ALL
), flagged AS (
    SELECT *, is_add AND lead(if(is_add, missing_date, NULL)) OVER listing IS DISTINCT FROM missing_date AS closes
    FROM events WINDOW listing AS (PARTITION BY country_code, store_no, sub_article_no
                                   ORDER BY changed_at, missing_date)
), numbered AS (
    SELECT *, count(*) FILTER (closes)
               OVER (PARTITION BY country_code, store_no, sub_article_no ORDER BY changed_at, missing_date)
                  - closes::INT AS episode_no
    FROM flagged
)
SELECT country_code, store_no, sub_article_no, episode_no, min(changed_at) AS started_at,
       max(changed_at) FILTER (closes) AS closed_at, count(DISTINCT missing_date) FILTER (NOT is_add) AS reported_days
FROM numbered GROUP BY ALL

WITH days AS (
    SELECT *, lag(missing_date) OVER (PARTITION BY country_code, store_no, sub_article_no ORDER BY missing_date)
               AS day_before
    FROM (SELECT DISTINCT country_code, store_no, sub_article_no, missing_date FROM $typed_reports WHERE has_bbd = 'NO')
), breaks AS (
    SELECT *, missing_date - day_before - 1 > (SELECT count(*) FROM $closed_days c
                                               WHERE c.country_code = d.country_code AND c.store_no = d.store_no
                                                 AND c.work_date > d.day_before AND c.work_date < d.missing_date)
                                                     AS broken
    FROM days d
), streaks AS (
    SELECT country_code, store_no, sub_article_no, min(missing_date) AS first_date, max(missing_date) AS last_date,
           count(*) AS reported_days
    FROM (SELECT *, count(*) FILTER (broken)
          OVER (PARTITION BY country_code, store_no, sub_article_no ORDER BY missing_date) AS streak
          FROM breaks)
    GROUP BY country_code, store_no, sub_article_no, streak
)
SELECT *, EXISTS (FROM $typed_reports r
                  WHERE r.country_code = s.country_code AND r.store_no = s.store_no
                      AND r.sub_article_no = s.sub_article_no
                    AND r.has_bbd = 'YES' AND r.missing_date - s.last_date IN (0, 1)) AS resolved
FROM streaks s

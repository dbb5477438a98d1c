SELECT country_code, store_no, missing_date,
       count(DISTINCT sub_article_no) FILTER (has_bbd = 'NO') AS missing_listings,
       count(DISTINCT sub_article_no) FILTER (has_bbd = 'YES') AS added_listings, $run_date AS run_date
FROM $typed_reports SEMI JOIN country_zones USING (country_code)
WHERE partition_time::DATE BETWEEN $first_day AND $last_day AND missing_date BETWEEN $first_day AND $last_day
GROUP BY ALL

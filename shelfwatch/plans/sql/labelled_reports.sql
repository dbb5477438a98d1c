SELECT r.*, article_name, department_name, store_name,
       try_cast(article_no::HUGEINT * 1000000 + variant_no::HUGEINT * 1000 + bundle_no AS BIGINT) AS article_id,
       concat(country_code, store_no, article_no, bundle_no, variant_no, sub_article_no) AS item_key
FROM (SELECT DISTINCT country_code, store_no, article_no, bundle_no, variant_no, sub_article_no, missing_date,
             department_no
      FROM $typed_reports) r
LEFT JOIN articles USING (country_code, article_no)
LEFT JOIN $department_names USING (country_code, department_no)
LEFT JOIN $store_names USING (country_code, store_no)

WITH totals AS (
    SELECT country_code, date_trunc('quarter', finished_at)::DATE AS quarter_start, article_no,
           sum(amount)::DECIMAL(28, 3) AS quantity, count(*) AS lots
    FROM $finished_actions JOIN $first_tasks USING (country_code, store_no, task_id)
    WHERE action_name = 'WRITE_OFF' AND amount > 0 GROUP BY ALL
)
SELECT country_code, quarter_start,
       (row_number() OVER (PARTITION BY country_code, quarter_start ORDER BY quantity DESC, article_no))::INT AS place,
       article_no, article_name, quantity, lots
FROM totals LEFT JOIN articles USING (country_code, article_no)
QUALIFY place <= 10

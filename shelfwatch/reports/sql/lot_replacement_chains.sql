WITH RECURSIVE lots AS (
    SELECT country_code, store_no, task_id, f.article_no, f.bundle_no, f.variant_no, f.changed_at AS started_at,
           min(v.changed_at) FILTER (v.is_deleted) AS ended_at
    FROM $first_tasks f JOIN $typed_tasks v USING (country_code, store_no, task_id) GROUP BY ALL
), linked AS (
    SELECT country_code, store_no, a.task_id, a.ended_at,
           first(b.task_id ORDER BY b.started_at, b.task_id)
               FILTER (b.started_at > a.ended_at AND b.started_at <= a.ended_at + INTERVAL 168 HOUR) AS next_task_id
    FROM lots a JOIN lots b USING (country_code, store_no, article_no, bundle_no, variant_no) GROUP BY ALL
), walk AS (
    SELECT country_code, store_no, task_id, next_task_id, task_id AS last_task_id, 0::BIGINT AS hops,
           ended_at AS chain_ended_at
    FROM linked WHERE next_task_id IS NULL
    UNION ALL
    SELECT l.country_code, l.store_no, l.task_id, l.next_task_id, w.last_task_id, w.hops + 1, w.chain_ended_at
    FROM linked l JOIN walk w ON w.country_code = l.country_code AND w.store_no = l.store_no
        AND w.task_id = l.next_task_id
)
FROM walk

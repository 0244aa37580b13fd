SELECT user_id,
       coalesce(s.live, 0) AS source_active, coalesce(s.gone, 0) AS source_deleted,
       coalesce(l.live, 0) AS log_active, coalesce(l.gone, 0) AS log_deleted,
       coalesce(s.unsent, 0)::BIGINT AS unsent_deletes, source_active = log_active AS in_sync
FROM (SELECT user_id, count(*) - count(deleted_at) AS live, count(deleted_at) AS gone,
             sum(unsent) AS unsent
      FROM ${orders_with_unsent_deletes} GROUP BY user_id) s
FULL JOIN (SELECT user_id, count(*) FILTER (is_deleted = 0) AS live,
                  count(*) FILTER (is_deleted = 1) AS gone
           FROM ${latest_rows} GROUP BY user_id) l USING (user_id)

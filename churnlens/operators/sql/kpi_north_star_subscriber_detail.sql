-- One row per valid subscriber row with cancel flag and core-action adoption.
WITH u AS (SELECT customerid,
                  sum(total_usage) FILTER (WHERE action_type_id = 1) AS s1,
                  sum(total_usage) FILTER (WHERE action_type_id = 3) AS s3
           FROM ({fct_usage_clean}) f GROUP BY customerid)
SELECT s.customerid, s.channel, s.cancel_date IS NOT NULL AS has_cancel_date,
       coalesce(u.s1 > 0, false) AS adopted_action_1, coalesce(u.s3 > 0, false) AS adopted_action_3,
       coalesce(u.s1 > 0, false) AND coalesce(u.s3 > 0, false) AS north_star_both_core
FROM ({subscriber_rows}) s LEFT JOIN u ON s.customerid = u.customerid

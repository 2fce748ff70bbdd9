-- Weekly share of active subscribers who used both core actions.
WITH subs AS (SELECT DISTINCT customerid FROM ({kpi_north_star_subscriber_detail}) d WHERE customerid IS NOT NULL),
w AS (SELECT CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, customerid,
             sum(usage_count) AS s, sum(usage_count) FILTER (WHERE action_type_id = 1) AS s1,
             sum(usage_count) FILTER (WHERE action_type_id = 3) AS s3
      FROM ({events_dedup}) e WHERE customerid IN (SELECT customerid FROM subs) GROUP BY 1, 2)
SELECT week_start, CAST(count(*) AS BIGINT) AS active_subscribers,
       CAST(count(*) FILTER (WHERE s1 > 0 AND s3 > 0) AS BIGINT) AS both_core,
       count(*) FILTER (WHERE s1 > 0 AND s3 > 0) / count(*)::DOUBLE AS north_star_rate
FROM w WHERE s > 0 GROUP BY week_start

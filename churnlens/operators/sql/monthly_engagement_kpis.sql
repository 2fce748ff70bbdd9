-- Engagement and power users per month of events: valid customer rows signed up by then, paired with the month's usage.
WITH u AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, customerid, action_type_id,
                  greatest(coalesce(sum(usage_count), 0), 0) AS total_usage
           FROM ({events_dedup}) e GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT month_start FROM u),
c AS (SELECT month_start, customerid FROM months, ({valid_customers}) v
      WHERE signup_date < month_start + INTERVAL 1 MONTH AND customerid IS NOT NULL),
p AS (SELECT c.month_start, c.customerid, u.total_usage
      FROM c LEFT JOIN u ON u.month_start = c.month_start AND u.customerid = c.customerid),
s AS (SELECT month_start, customerid, sum(total_usage) AS s FROM p WHERE total_usage IS NOT NULL GROUP BY 1, 2),
q AS (SELECT month_start, quantile_disc(s, 0.75) AS p75, count(*) AS n FROM s GROUP BY 1),
power AS (SELECT q.month_start, p75, n, count(*) AS power_users FROM q JOIN s ON s.month_start = q.month_start AND s.s >= p75
          GROUP BY 1, 2, 3),
e AS (SELECT month_start, count(DISTINCT customerid) FILTER (WHERE total_usage > 0) AS active,
             count(DISTINCT customerid) AS total, avg(total_usage) FILTER (WHERE total_usage > 0) AS mean
      FROM p GROUP BY 1)
SELECT m.month_start, coalesce(active, 0) AS active_users, coalesce(total, 0) AS total_customers,
       active / total::DOUBLE AS active_usage_penetration, mean AS avg_usage_per_active_user,
       CAST(p75 AS BIGINT) AS p75_usage, power_users, n AS active_usage_customers, power_users / n::DOUBLE AS power_user_rate
FROM months m LEFT JOIN e ON e.month_start = m.month_start LEFT JOIN power w ON w.month_start = m.month_start

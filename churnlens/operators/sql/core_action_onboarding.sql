-- Per signup month: customers who reached each core action, and both, and the median days taken.
WITH c AS (SELECT customerid, min(signup_date) AS signup_day FROM customers_raw WHERE customerid IS NOT NULL
           GROUP BY 1 HAVING min(signup_date) >= (SELECT min(CAST(event_time AS DATE)) FROM usage_events)),
r AS (SELECT c.customerid, c.signup_day,
             min(CAST(event_time AS DATE)) FILTER (WHERE action_type_id = 1) AS d1,
             min(CAST(event_time AS DATE)) FILTER (WHERE action_type_id = 3) AS d3
      FROM c LEFT JOIN ({events_dedup}) e ON e.customerid = c.customerid AND usage_count > 0
                                         AND CAST(event_time AS DATE) >= c.signup_day
      GROUP BY 1, 2),
m AS (SELECT signup_day, 'action_1' AS milestone, d1 AS day FROM r
      UNION ALL SELECT signup_day, 'action_3', d3 FROM r
      UNION ALL SELECT signup_day, 'both_core', CASE WHEN d1 >= d3 THEN d1 WHEN d3 > d1 THEN d3 END FROM r)
SELECT CAST(date_trunc('month', signup_day) AS DATE) AS cohort_month, milestone, count(*) AS customers,
       count(day) AS reached, count(day) / count(*)::DOUBLE AS reach_rate,
       quantile_disc(day - signup_day, 0.5) AS median_days
FROM m GROUP BY 1, 2

-- New, retained, returned and lost active users per acquisition channel and month.
WITH a AS (SELECT DISTINCT customerid, CAST(date_trunc('month', event_time) AS DATE) AS m
           FROM ({events_dedup}) e WHERE customerid IS NOT NULL AND usage_count > 0),
p AS (SELECT customerid, channel FROM (
        SELECT customerid, {channel_label:channel} AS channel,
               row_number() OVER (PARTITION BY customerid ORDER BY signup_date, {channel_label:channel}) AS rn
        FROM customers_raw WHERE customerid IS NOT NULL AND signup_date IS NOT NULL) WHERE rn = 1),
months AS (SELECT DISTINCT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a),
states AS (
  SELECT u.customerid, months.m, now.m IS NOT NULL AS active, prev.m IS NOT NULL AS was_active, u.first_month
  FROM (SELECT customerid, min(m) AS first_month FROM a GROUP BY 1) u CROSS JOIN months
  LEFT JOIN a now ON now.customerid = u.customerid AND now.m = months.m
  LEFT JOIN a prev ON prev.customerid = u.customerid AND prev.m = months.m - INTERVAL 1 MONTH)
SELECT coalesce(channel, 'Unknown') AS channel, m AS month_start, count(*) FILTER (WHERE active) AS active_users,
       count(*) FILTER (WHERE active AND m = first_month) AS new_users,
       count(*) FILTER (WHERE active AND was_active) AS retained_users,
       count(*) FILTER (WHERE active AND NOT was_active AND m > first_month) AS returned_users,
       count(*) FILTER (WHERE was_active AND NOT active) AS lost_users,
       count(*) FILTER (WHERE active) - count(*) FILTER (WHERE was_active) AS net_growth
FROM states LEFT JOIN p USING (customerid) WHERE active OR was_active GROUP BY 1, 2

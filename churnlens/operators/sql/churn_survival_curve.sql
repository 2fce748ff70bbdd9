-- Share of subscriptions still running after n days, per channel.
WITH s AS (
  SELECT channel, coalesce(cancel_date <= DATE '2026-04-11', false) AS ended,
         CASE WHEN cancel_date <= DATE '2026-04-11' THEN cancel_date ELSE DATE '2026-04-11' END - first_subscription_date AS days
  FROM ({subscriber_rows}) r WHERE first_subscription_date <= DATE '2026-04-11'),
d AS (SELECT DISTINCT channel, days FROM s WHERE ended),
r AS (SELECT d.channel, d.days, count(*) AS at_risk, count(*) FILTER (WHERE ended AND s.days = d.days) AS cancelled
      FROM d JOIN s ON s.channel = d.channel AND s.days >= d.days GROUP BY 1, 2)
SELECT r.channel, r.days, r.at_risk, r.cancelled, product(1 - p.cancelled / p.at_risk::DOUBLE) AS still_subscribed
FROM r JOIN r p ON p.channel = r.channel AND p.days <= r.days GROUP BY 1, 2, 3, 4

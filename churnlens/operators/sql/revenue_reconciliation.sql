-- Billed amounts that the customer's dates don't explain, and subscribers never billed.
WITH c AS (SELECT customerid, date_trunc('month', min(first_subscription_date)) AS s, date_trunc('month', max(cancel_date)) AS x
           FROM customers_raw WHERE customerid IS NOT NULL GROUP BY 1),
r AS (SELECT CASE WHEN r.customerid IS NULL THEN 'missing_customer' WHEN c.customerid IS NULL THEN 'unknown_customer'
                  WHEN s IS NULL THEN 'never_subscribed' WHEN date_trunc('month', revenue_month) < s THEN 'before_subscription'
                  WHEN revenue_usd > 0 AND date_trunc('month', revenue_month) > x THEN 'after_cancel' END AS reason,
             revenue_id, r.customerid, revenue_month, revenue_usd
      FROM subscription_revenue r LEFT JOIN c ON c.customerid = r.customerid)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'never_billed', NULL, customerid, NULL, NULL FROM c
WHERE s IS NOT NULL AND customerid NOT IN (SELECT customerid FROM subscription_revenue WHERE customerid IS NOT NULL)

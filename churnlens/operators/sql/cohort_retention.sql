-- Share of each signup-month cohort active in each later month of the activity span.
WITH cohorts AS (SELECT customerid, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
                 FROM customers_raw WHERE customerid IS NOT NULL AND signup_date IS NOT NULL GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
act AS (SELECT DISTINCT customerid, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS m
        FROM usage_events WHERE customerid IS NOT NULL AND usage_count > 0),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM act),
months AS (SELECT CAST(g AS DATE) AS m FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS t(g)),
hits AS (SELECT c.cohort_month, a.m, count(*) AS n FROM act a JOIN cohorts c ON a.customerid = c.customerid
         WHERE a.m >= c.cohort_month GROUP BY 1, 2)
SELECT s.cohort_month, months.m AS activity_month,
       CAST(date_diff('month', s.cohort_month, months.m) AS INTEGER) AS month_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(h.n, 0) AS BIGINT) AS active_customers,
       coalesce(h.n, 0) / s.cohort_size::DOUBLE AS retention_rate
FROM sizes s JOIN months ON months.m >= s.cohort_month
LEFT JOIN hits h ON h.cohort_month = s.cohort_month AND h.m = months.m

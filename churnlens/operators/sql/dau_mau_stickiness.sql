-- Average daily actives (inactive days in the span count 0) over monthly actives.
WITH a AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d, customerid FROM usage_events
           WHERE customerid IS NOT NULL AND usage_count > 0),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM a),
dau AS (SELECT d, count(DISTINCT customerid) AS n FROM a GROUP BY d),
days AS (SELECT CAST(g AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(g)),
per_day AS (SELECT days.d, coalesce(dau.n, 0) AS n FROM days LEFT JOIN dau ON days.d = dau.d),
mau AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(DISTINCT customerid) AS mau FROM a GROUP BY 1)
SELECT mau.m AS month_start, CAST(mau.mau AS BIGINT) AS mau, avg(per_day.n) AS avg_dau,
       avg(per_day.n) / mau.mau AS stickiness
FROM mau JOIN per_day ON CAST(date_trunc('month', per_day.d) AS DATE) = mau.m
GROUP BY mau.m, mau.mau

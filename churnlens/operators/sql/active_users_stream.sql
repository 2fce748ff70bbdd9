-- Daily actives over rows not more than 48 hours older than the latest event seen before their arrival.
WITH per_arrival AS (SELECT ingested_at, max(event_time) AS mx FROM usage_events GROUP BY ingested_at),
prior AS (SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM per_arrival),
kept AS (SELECT e.* FROM usage_events e JOIN prior p ON e.ingested_at = p.ingested_at
         WHERE p.prior_max IS NULL OR e.event_time >= p.prior_max - INTERVAL 48 HOUR)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS activity_date, CAST(count(DISTINCT customerid) AS BIGINT) AS active_users
FROM kept WHERE customerid IS NOT NULL AND usage_count > 0 GROUP BY 1

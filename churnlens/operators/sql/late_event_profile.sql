-- Rows, distinct events and the largest lateness per lateness bucket.
WITH l AS (SELECT event_id, epoch_us(ingested_at) - epoch_us(event_time) AS us FROM usage_events)
SELECT CASE WHEN us < 0 THEN 'ahead' WHEN us < 60000000 THEN 'under_1m' WHEN us < 3600000000 THEN '1m_1h'
            WHEN us < 86400000000 THEN '1h_1d' WHEN us < 604800000000 THEN '1d_7d' ELSE 'over_7d' END AS bucket,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY 1

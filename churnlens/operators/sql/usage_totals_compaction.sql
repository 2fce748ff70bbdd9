-- Compaction changes no total.
SELECT * FROM ({event_usage_stream}) t

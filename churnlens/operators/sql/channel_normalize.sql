-- Each distinct raw channel text with its reporting label.
SELECT raw_channel, {channel_label:raw_channel} AS channel
FROM (SELECT DISTINCT channel AS raw_channel FROM customers_raw)

-- Subscriber rows with an id per channel.
SELECT channel, CAST(count(customerid) AS BIGINT) AS subscribers
FROM ({kpi_north_star_subscriber_detail}) d GROUP BY channel

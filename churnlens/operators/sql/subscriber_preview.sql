-- First 200 subscriber rows by customer id, channel and flag.
SELECT customerid, channel, north_star_both_core FROM ({kpi_north_star_subscriber_detail}) d
ORDER BY customerid ASC NULLS LAST, channel ASC, north_star_both_core ASC LIMIT 200

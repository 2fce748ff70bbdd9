-- North Star detail rows for the default choice: every channel.
SELECT * FROM ({kpi_north_star_subscriber_detail}) d

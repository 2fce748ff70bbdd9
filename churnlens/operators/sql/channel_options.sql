-- Distinct non-NULL channels of the North Star detail.
SELECT DISTINCT channel FROM ({kpi_north_star_subscriber_detail}) d WHERE channel IS NOT NULL

-- North Star share without and with a cancel date, and the churn proxy.
SELECT avg(CASE WHEN north_star_both_core THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT has_cancel_date)
         AS north_star_not_churned,
       avg(CASE WHEN north_star_both_core THEN 1.0 ELSE 0.0 END) FILTER (WHERE has_cancel_date)
         AS north_star_churned,
       avg(CASE WHEN has_cancel_date THEN 1.0 ELSE 0.0 END) AS churn_proxy
FROM ({kpi_north_star_subscriber_detail}) d

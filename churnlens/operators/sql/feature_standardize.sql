-- Population z-scores of the adoption flags and tenure over rows with a tenure.
WITH t AS (SELECT * FROM ({churn_feature_table}) f WHERE tenure_days_since_signup IS NOT NULL),
s AS (SELECT avg(action_adopt_1) m1, stddev_pop(action_adopt_1) s1, avg(action_adopt_2) m2, stddev_pop(action_adopt_2) s2,
             avg(action_adopt_3) m3, stddev_pop(action_adopt_3) s3, avg(action_adopt_4) m4, stddev_pop(action_adopt_4) s4,
             avg(action_adopt_5) m5, stddev_pop(action_adopt_5) s5, avg(action_adopt_6) m6, stddev_pop(action_adopt_6) s6,
             avg(action_adopt_7) m7, stddev_pop(action_adopt_7) s7, avg(action_adopt_8) m8, stddev_pop(action_adopt_8) s8,
             avg(tenure_days_since_signup) mt, stddev_pop(tenure_days_since_signup) st FROM t)
SELECT customerid, churn_proxy,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (action_adopt_1 - m1) / s1 END AS z_action_adopt_1,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (action_adopt_2 - m2) / s2 END AS z_action_adopt_2,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (action_adopt_3 - m3) / s3 END AS z_action_adopt_3,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (action_adopt_4 - m4) / s4 END AS z_action_adopt_4,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (action_adopt_5 - m5) / s5 END AS z_action_adopt_5,
       CASE WHEN s6 = 0 THEN 0.0 ELSE (action_adopt_6 - m6) / s6 END AS z_action_adopt_6,
       CASE WHEN s7 = 0 THEN 0.0 ELSE (action_adopt_7 - m7) / s7 END AS z_action_adopt_7,
       CASE WHEN s8 = 0 THEN 0.0 ELSE (action_adopt_8 - m8) / s8 END AS z_action_adopt_8,
       CASE WHEN st = 0 THEN 0.0 ELSE (tenure_days_since_signup - mt) / st END AS z_tenure_days_since_signup
FROM t, s

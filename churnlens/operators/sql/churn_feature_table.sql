-- Pivoted raw usage with adoption flags and tenure to the 2026-04-11 snapshot.
SELECT *, CAST(action_usage_1 > 0 AS INTEGER) AS action_adopt_1, CAST(action_usage_2 > 0 AS INTEGER) AS action_adopt_2,
       CAST(action_usage_3 > 0 AS INTEGER) AS action_adopt_3, CAST(action_usage_4 > 0 AS INTEGER) AS action_adopt_4,
       CAST(action_usage_5 > 0 AS INTEGER) AS action_adopt_5, CAST(action_usage_6 > 0 AS INTEGER) AS action_adopt_6,
       CAST(action_usage_7 > 0 AS INTEGER) AS action_adopt_7, CAST(action_usage_8 > 0 AS INTEGER) AS action_adopt_8,
       CAST(date_diff('day', signup_date, DATE '2026-04-11') AS BIGINT) AS tenure_days_since_signup
FROM ({action_usage_pivot}) p

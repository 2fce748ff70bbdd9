-- Adoption among churned and not churned subscriber rows, and their difference.
WITH f AS ({churn_feature_table}),
u AS (SELECT a.action_type_id, f.churn_proxy,
             CASE a.action_type_id WHEN 1 THEN action_adopt_1 WHEN 2 THEN action_adopt_2 WHEN 3 THEN action_adopt_3
                  WHEN 4 THEN action_adopt_4 WHEN 5 THEN action_adopt_5 WHEN 6 THEN action_adopt_6
                  WHEN 7 THEN action_adopt_7 WHEN 8 THEN action_adopt_8 END AS adopt
      FROM f, (SELECT action_type_id FROM action_labels) a),
g AS (SELECT action_type_id,
             count(*) FILTER (WHERE churn_proxy = 1 AND adopt = 1) AS ac, count(*) FILTER (WHERE churn_proxy = 0 AND adopt = 1) AS an,
             count(*) FILTER (WHERE churn_proxy = 1) AS nc, count(*) FILTER (WHERE churn_proxy = 0) AS nn
      FROM u GROUP BY action_type_id)
SELECT action_type_id, CAST(ac AS BIGINT) AS adopters_churned, CAST(an AS BIGINT) AS adopters_not_churned,
       ac / NULLIF(nc, 0)::DOUBLE AS p_adopt_given_churned, an / NULLIF(nn, 0)::DOUBLE AS p_adopt_given_not_churned,
       an / NULLIF(nn, 0)::DOUBLE - ac / NULLIF(nc, 0)::DOUBLE AS lift
FROM g

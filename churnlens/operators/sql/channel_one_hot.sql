-- One-hot raw channel over the sorted category list of the training rows.
WITH t AS (SELECT customerid, channel FROM ({churn_feature_table}) f WHERE tenure_days_since_signup IS NOT NULL),
cats AS (SELECT list(DISTINCT channel ORDER BY channel) AS l FROM t)
SELECT customerid, channel, list_transform(l, lambda c: CASE WHEN c = channel THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS channel_onehot
FROM t, cats

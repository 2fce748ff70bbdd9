-- Feature adoption with the readable action label.
SELECT f.action_type_id, l.action_label, f.adopting_customers, f.total_customers, f.feature_adoption_rate
FROM ({kpi_feature_adoption}) f LEFT JOIN action_labels l ON f.action_type_id = l.action_type_id

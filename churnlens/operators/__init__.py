"""DataFrame operators: cleaning, KPI views, dashboard slices, checks,
churn-driver analysis and event-level metrics."""

-- Cleaned customers who signed up in 2024 (start inclusive, end exclusive).
SELECT * FROM ({dim_customers_clean}) d
WHERE signup_date >= DATE '2024-01-01' AND signup_date < DATE '2025-01-01'

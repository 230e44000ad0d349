-- Stored rows from 2024-01-10 to 2024-01-20, undated rows excluded.
SELECT sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date, utm_source, utm_medium,
       utm_campaign, utm_term, utm_content, total_revenue, sale_day
FROM sales_transformed
WHERE sale_day BETWEEN DATE '2024-01-10' AND DATE '2024-01-20' AND sale_date IS NOT NULL

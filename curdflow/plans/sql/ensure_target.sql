-- An existing target is returned unchanged.
SELECT sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date, utm_source, utm_medium,
       utm_campaign, utm_term, utm_content, total_revenue, sale_day
FROM sales_transformed

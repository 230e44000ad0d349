-- Revenue rows with the partition day recomputed from sale_date in UTC.
SELECT sale_id, user_id, user_name, cheese_name, cheese_type, quantity, sale_date, utm_source, utm_medium,
       utm_campaign, utm_term, utm_content, total_revenue, CAST(timezone('UTC', sale_date) AS DATE) AS sale_day
FROM sales_transformed

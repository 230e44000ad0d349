-- What each campaign earned per stored day, and the shoppers who first bought that day.
WITH t AS (SELECT *, lower(trim(utm_campaign)) AS campaign FROM sales_transformed),
first AS (SELECT user_id, min(sale_day) AS day FROM sales_transformed GROUP BY user_id)
SELECT sale_day, campaign AS utm_campaign, count(*) AS sales, count(DISTINCT t.user_id) AS shoppers,
       count(DISTINCT CASE WHEN first.day = sale_day THEN t.user_id END) AS new_shoppers,
       sum(coalesce(quantity, 0))::BIGINT AS quantity, sum(coalesce(total_revenue, 0)) AS revenue
FROM t LEFT JOIN first ON t.user_id = first.user_id
GROUP BY sale_day, campaign

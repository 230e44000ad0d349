-- Nulls in every REQUIRED column of the run date's landed batch.
SELECT 'shoppers' AS table_name, 'user_id' AS column_name, count_if(user_id IS NULL)::BIGINT AS nulls FROM shoppers WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'shoppers', 'user_name', count_if(user_name IS NULL) FROM shoppers WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'shoppers', 'sign_up_date', count_if(sign_up_date IS NULL) FROM shoppers WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'shoppers', 'updated_at', count_if(updated_at IS NULL) FROM shoppers WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'cheeses', 'cheese_id', count_if(cheese_id IS NULL) FROM cheeses WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'cheeses', 'cheese_name', count_if(cheese_name IS NULL) FROM cheeses WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'cheeses', 'cheese_type', count_if(cheese_type IS NULL) FROM cheeses WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'cheeses', 'price', count_if(price IS NULL) FROM cheeses WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'cheeses', 'updated_at', count_if(updated_at IS NULL) FROM cheeses WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'utms', 'utm_id', count_if(utm_id IS NULL) FROM utms WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'utms', 'updated_at', count_if(updated_at IS NULL) FROM utms WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'sale_id', count_if(sale_id IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'user_id', count_if(user_id IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'cheese_id', count_if(cheese_id IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'utm_id', count_if(utm_id IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'quantity', count_if(quantity IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'
UNION ALL SELECT 'purchases', 'sale_date', count_if(sale_date IS NULL) FROM purchases WHERE ds = DATE '2024-01-15'

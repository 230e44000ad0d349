-- Rows landed per table file for 2024-01-15; a table without rows gets no file.
SELECT 'users' AS table_name, count(*)::BIGINT AS rows FROM shoppers WHERE ds = DATE '2024-01-15' HAVING count(*) > 0
UNION ALL SELECT 'cheeses', count(*)::BIGINT FROM cheeses WHERE ds = DATE '2024-01-15' HAVING count(*) > 0
UNION ALL SELECT 'utms', count(*)::BIGINT FROM utms WHERE ds = DATE '2024-01-15' HAVING count(*) > 0
UNION ALL SELECT 'sales', count(*)::BIGINT FROM purchases WHERE ds = DATE '2024-01-15' HAVING count(*) > 0

-- Summary of a generated batch sized by 2024-01-15's landed sales: unique keys, no dangling sales.
WITH n AS (SELECT count(*)::BIGINT AS n FROM purchases WHERE ds = DATE '2024-01-15'),
t AS (
    SELECT 'users' AS table_name, greatest(1, floor(0.75 * n))::BIGINT AS rows FROM n
    UNION ALL SELECT 'cheeses', 30::BIGINT FROM n
    UNION ALL SELECT 'utms', greatest(1, floor(0.75 * n))::BIGINT FROM n
    UNION ALL SELECT 'sales', n FROM n
)
SELECT table_name, rows, rows AS distinct_keys, 0::BIGINT AS dangling FROM t

-- Sales of the run date's batch that are undated or dated on another UTC day.
WITH b AS (
    SELECT sale_id, user_id, cheese_id, utm_id, quantity, sale_date,
           CAST(timezone('UTC', sale_date) AS DATE) AS sale_day
    FROM purchases WHERE ds = DATE '2024-01-15'
)
SELECT *, CAST(DATE '2024-01-15' - sale_day AS INTEGER) AS days_late
FROM b
WHERE sale_day IS NULL OR sale_day <> DATE '2024-01-15'

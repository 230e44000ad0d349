-- Price times quantity with the catalogue landed the same day, unrounded.
SELECT p.sale_id, p.ds, p.quantity, c.price, c.price * p.quantity AS total_revenue
FROM purchases p
JOIN cheeses c ON p.cheese_id = c.cheese_id AND p.ds = c.ds

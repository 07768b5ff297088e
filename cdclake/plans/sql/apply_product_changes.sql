SELECT id, name, price, category
FROM product_dumps
WHERE dump_date = DATE '2026-03-10'

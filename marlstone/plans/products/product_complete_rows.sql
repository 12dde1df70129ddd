SELECT * FROM products WHERE COLUMNS(*) IS NOT NULL

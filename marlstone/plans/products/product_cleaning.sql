SELECT * REPLACE (
    coalesce(product_description, 'Missing') AS product_description,
    coalesce(item_package_weight, avg(item_package_weight) OVER ()) AS item_package_weight,
    coalesce(list_price, avg(list_price) OVER ()) AS list_price,
    CASE batteries_included WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'Missing' END AS batteries_included,
    CASE batteries_required WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'Missing' END AS batteries_required,
    coalesce(item_classification, 'Missing') AS item_classification
)
FROM (FROM products WHERE coalesce(list_price, 0) <= 3000000)

SELECT column_name, column_value, count(*) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_of_present,
    count(*) / (SELECT count(*) FROM products) AS share_of_all
FROM (SELECT COLUMNS('target_label|batteries|item_classification|product_group_type')::VARCHAR FROM products)
    UNPIVOT (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value

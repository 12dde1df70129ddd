WITH named AS (
    SELECT product_id, list_filter([
        'batteries_included_'
            || CASE batteries_included WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'Missing' END,
        'batteries_required_'
            || CASE batteries_required WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'Missing' END,
        'item_classification_' || coalesce(item_classification, 'Missing'),
        'product_group_type_' || product_group_type
    ], lambda name: name IS NOT NULL) AS active_names
    FROM products
    WHERE coalesce(list_price, 0) <= 3000000
), everything AS (
    SELECT list_sort(list_distinct(flatten(list(active_names)))) AS all_names FROM named
)
SELECT product_id, [list_contains(active_names, name)::INT FOR name IN all_names] AS indicators, active_names
FROM named, everything

WITH counts AS (
    SELECT scope, column_name, x, count(x) AS n
    FROM (SELECT unnest(['all', if(disposition = 'Acceptable as is', 'accepted', 'reworked')]) AS scope, * FROM faults)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (
            status, product_type, factory_code, category, side, fault_code_group, fault_code, fault_code_description,
            cause_code_group, cause_code, cause_code_description
        ))
    GROUP BY ALL
)
SELECT scope, column_name, sum(n)::BIGINT AS present, count(x) AS levels, first(x ORDER BY n DESC, x) AS top_level,
    nullif(max(n), 0) AS top_count
FROM counts
GROUP BY scope, column_name

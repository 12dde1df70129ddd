WITH cells AS (
    SELECT fault_no, name, x, count(x) OVER (PARTITION BY name, x) AS frequency
    FROM faults UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^(fault|cause)_code')))
), filled AS (
    SELECT fault_no, name, coalesce(x, commonest) AS code,
        CASE
            WHEN name IN ('fault_code_group', 'fault_code') THEN 200
            WHEN name = 'cause_code_group' THEN 150
            WHEN name = 'fault_code_description' THEN (SELECT count(*) FROM faults) / 50
            ELSE 100
        END AS least_rows
    FROM cells JOIN (SELECT name, first(x ORDER BY frequency DESC, x) AS commonest FROM cells GROUP BY ALL) USING (name)
), collapsed AS (
    SELECT fault_no, name,
        if(code IS NOT NULL AND count(*) OVER (PARTITION BY name, code) < least_rows, 'other', code) AS kept
    FROM filled
)
FROM collapsed PIVOT (any_value(kept) FOR name IN (
    'fault_code_group', 'fault_code', 'fault_code_description',
    'cause_code_group', 'cause_code', 'cause_code_description'
))

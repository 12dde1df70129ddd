WITH measured AS (
    SELECT column_name, count(*) AS row_count, count(x) AS present, count(*) - count(x) AS missing,
        count(DISTINCT x) + (count(*) > count(x))::INT AS distinct_values
    FROM (SELECT COLUMNS(*)::VARCHAR FROM faults) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    row_count, present, missing, round_even(1000 * missing / row_count, 0) / 10 AS missing_pct, distinct_values,
    CASE WHEN missing > 0 THEN (row_number() OVER (ORDER BY missing DESC, column_name))::INT END AS missing_place
FROM measured JOIN (DESCRIBE faults) USING (column_name)

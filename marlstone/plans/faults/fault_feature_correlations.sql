WITH parsed AS (
    SELECT *,
        if(regexp_full_match(creation_date, '\d{4}-\d\d-\d\d'), month(try_cast(creation_date AS DATE)), NULL) AS month,
        if(regexp_full_match(frame_to, '\d+A?'), rtrim(frame_to, 'A')::DOUBLE, NULL) AS frame_end
    FROM faults
), fills AS (
    SELECT median(month) AS month, median(frame_from) AS frame_from, median(cross_from) AS cross_from,
        median(cross_to) AS cross_to,
        (SELECT frame_end FROM parsed GROUP BY 1 ORDER BY count(frame_end) DESC, 1 LIMIT 1) AS frame_end,
        (SELECT side FROM parsed GROUP BY 1 ORDER BY count(side) DESC, 1 LIMIT 1) AS side,
        (SELECT product_type FROM parsed GROUP BY 1 ORDER BY count(product_type) DESC, 1 LIMIT 1) AS product_type
    FROM parsed
), filled AS (
    SELECT fault_no, (disposition = 'Acceptable as is')::INT AS accepted, msn,
        coalesce(p.month, f.month)::DOUBLE AS created_month,
        (coalesce(p.frame_from, f.frame_from) + coalesce(p.frame_end, f.frame_end)) / 2 AS frame_avg,
        (coalesce(p.cross_from, f.cross_from) + coalesce(p.cross_to, f.cross_to)) / 2 AS cross_avg,
        regexp_replace(coalesce(p.side, f.side), '^(LEFT|RIGHT) SIDE$', '\1') AS side, factory_code,
        coalesce(p.product_type, f.product_type) AS product_type, if(status = 'INP', 'DIF', status) AS status
    FROM parsed p, fills f
), levels AS (
    SELECT fault_no, attribute, level
    FROM filled UNPIVOT (level FOR attribute IN (side, factory_code, product_type, status))
), indicators AS (
    SELECT DISTINCT attribute, level FROM levels QUALIFY level > min(level) OVER (PARTITION BY attribute)
), cells AS (
    FROM (SELECT fault_no, COLUMNS('accepted|msn|created_month|_avg')::DOUBLE FROM filled)
        UNPIVOT INCLUDE NULLS (x FOR name IN (accepted, msn, created_month, frame_avg, cross_avg))
    UNION ALL
    SELECT fault_no, attribute || '_' || indicators.level, (levels.level = indicators.level)::DOUBLE
    FROM levels JOIN indicators USING (attribute)
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
    CASE WHEN isfinite(corr(a.x, b.x)) THEN round(corr(a.x, b.x), 9) END AS correlation
FROM cells a JOIN cells b USING (fault_no)
GROUP BY a.name, b.name

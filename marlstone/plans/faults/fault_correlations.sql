WITH cells AS (
    FROM (
        SELECT fault_no, msn::DOUBLE AS msn, frame_from, cross_from, cross_to,
            (disposition = 'Acceptable as is')::DOUBLE AS accepted
        FROM faults
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (msn, frame_from, cross_from, cross_to, accepted))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
    CASE WHEN isfinite(corr(a.x, b.x)) THEN round(corr(a.x, b.x), 9) END AS correlation
FROM cells a JOIN cells b USING (fault_no)
GROUP BY a.name, b.name

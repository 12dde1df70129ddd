WITH cells AS (
    SELECT *, count(x) OVER (PARTITION BY scope, column_name, x) AS frequency
    FROM (
        SELECT unnest(['all', if(disposition = 'Acceptable as is', 'accepted', 'reworked')]) AS scope,
            msn::DOUBLE AS msn, frame_from, cross_from, cross_to
        FROM faults
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (msn, frame_from, cross_from, cross_to))
)
SELECT scope, column_name, count(x) AS present, avg(x) AS mean_value, stddev_samp(x) AS deviation, min(x) AS lowest,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS highest,
    first(x ORDER BY frequency DESC, x) AS commonest
FROM cells
GROUP BY scope, column_name

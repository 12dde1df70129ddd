WITH parsed AS (
    SELECT *,
        if(regexp_full_match(creation_date, '\d{4}-\d\d-\d\d'), month(try_cast(creation_date AS DATE)), NULL) AS month,
        if(regexp_full_match(frame_to, '\d+A?'), rtrim(frame_to, 'A')::DOUBLE, NULL) AS frame_end
    FROM faults
), fills AS (
    SELECT median(month) AS month, median(frame_from) AS frame_from, median(cross_from) AS cross_from,
        median(cross_to) AS cross_to,
        (SELECT frame_end FROM parsed GROUP BY 1 ORDER BY count(frame_end) DESC, 1 LIMIT 1) AS frame_end
    FROM parsed
), cells AS (
    SELECT *, count(x) OVER (PARTITION BY accepted, column_name, x) AS frequency
    FROM (
        SELECT (disposition = 'Acceptable as is')::INT AS accepted, msn::DOUBLE AS msn,
            coalesce(p.month, f.month)::DOUBLE AS created_month,
            (coalesce(p.frame_from, f.frame_from) + coalesce(p.frame_end, f.frame_end)) / 2 AS frame_avg,
            (coalesce(p.cross_from, f.cross_from) + coalesce(p.cross_to, f.cross_to)) / 2 AS cross_avg
        FROM parsed p, fills f
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (msn, created_month, frame_avg, cross_avg))
)
SELECT accepted, column_name, count(x) AS present, avg(x) AS mean_value, stddev_samp(x) AS deviation, min(x) AS lowest,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS highest,
    first(x ORDER BY frequency DESC, x) AS commonest
FROM cells
GROUP BY accepted, column_name

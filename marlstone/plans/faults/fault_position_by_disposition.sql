WITH parsed AS (
    SELECT *, if(regexp_full_match(frame_to, '\d+A?'), rtrim(frame_to, 'A')::DOUBLE, NULL) AS frame_end FROM faults
), fills AS (
    SELECT median(frame_from) AS frame_from, median(cross_from) AS cross_from, median(cross_to) AS cross_to,
        (SELECT frame_end FROM parsed GROUP BY 1 ORDER BY count(frame_end) DESC, 1 LIMIT 1) AS frame_end
    FROM parsed
), positions AS (
    SELECT unnest(['all', if(disposition = 'Acceptable as is', 'accepted', 'reworked')]) AS scope,
        (coalesce(p.frame_from, f.frame_from) + coalesce(p.frame_end, f.frame_end)) / 2 AS frame_avg,
        (coalesce(p.cross_from, f.cross_from) + coalesce(p.cross_to, f.cross_to)) / 2 AS cross_avg
    FROM parsed p, fills f
)
SELECT scope, feature, count(x) AS present, avg(x) AS mean_value, stddev_samp(x) AS deviation, min(x) AS lowest,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS highest
FROM positions UNPIVOT INCLUDE NULLS (x FOR feature IN (frame_avg, cross_avg))
GROUP BY scope, feature

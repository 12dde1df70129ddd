WITH parsed AS (
    SELECT disposition = 'Acceptable as is' AS is_accepted,
        if(regexp_full_match(creation_date, '\d{4}-\d\d-\d\d'), month(try_cast(creation_date AS DATE)), NULL) AS month
    FROM faults
)
SELECT coalesce(month, (SELECT median(month) FROM parsed))::DOUBLE AS created_month, count(*) AS faults,
    count(*) - count(month) AS filled, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (NOT is_accepted) AS reworked
FROM parsed
WHERE (SELECT count(month) FROM parsed) > 0
GROUP BY ALL

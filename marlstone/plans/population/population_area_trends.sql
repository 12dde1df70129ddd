WITH series AS (
    SELECT area_id, level_1, census_year, sum(head_count::BIGINT)::BIGINT AS people
    FROM population
    WHERE regexp_full_match(head_count, '[0-9]{1,12}')
    GROUP BY ALL
)
SELECT *,
    100.0::DOUBLE * (people - lag(people) OVER years) / nullif(lag(people) OVER years, 0) AS growth_pct,
    100.0::DOUBLE * people / nullif(max(people) FILTER (level_1 = 'Total Residents') OVER area_year, 0) AS share_pct
FROM series
WINDOW years AS (PARTITION BY area_id, level_1 ORDER BY census_year), area_year AS (PARTITION BY area_id, census_year)

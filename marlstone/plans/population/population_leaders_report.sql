WITH counted AS (
    SELECT *, head_count::BIGINT AS people FROM population WHERE regexp_full_match(head_count, '[0-9]{1,12}')
), series AS (
    SELECT 'ethnicity' AS dimension, census_year, level_1 AS group_name, sum(people)::BIGINT AS people
    FROM counted WHERE NOT regexp_matches(level_1, 'Male|Female|Residents') GROUP BY ALL
    UNION ALL
    SELECT 'age', census_year, level_2, sum(people)::BIGINT FROM counted WHERE level_1 = 'Total Residents' GROUP BY ALL
), leaders AS (
    SELECT dimension, first(group_name ORDER BY census_year DESC, people DESC, group_name) AS group_name
    FROM series GROUP BY dimension
), everyone AS (
    SELECT census_year, sum(people)::BIGINT AS all_people FROM counted WHERE level_1 = 'Total Residents' GROUP BY ALL
), grown AS (
    SELECT dimension, census_year, group_name, people, all_people,
        100.0::DOUBLE * (people - lag(people) OVER years) / nullif(lag(people) OVER years, 0) AS growth_pct,
        100.0::DOUBLE * people / nullif(all_people, 0) AS share_pct
    FROM series JOIN leaders USING (dimension, group_name) LEFT JOIN everyone USING (census_year)
    WINDOW years AS (PARTITION BY dimension ORDER BY census_year)
)
SELECT *, avg(growth_pct) OVER (PARTITION BY dimension) AS mean_growth_pct FROM grown

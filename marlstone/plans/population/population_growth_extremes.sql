WITH counted AS (
    SELECT *, head_count::BIGINT AS people,
        min(census_year) OVER (PARTITION BY area_id) AS first_year,
        max(census_year) OVER (PARTITION BY area_id) AS last_year
    FROM population
    WHERE regexp_full_match(head_count, '[0-9]{1,12}')
), members AS (
    SELECT *, 'male' AS dimension, level_1 AS group_name FROM counted WHERE contains(level_1, 'Male')
    UNION ALL SELECT *, 'female', level_1 FROM counted WHERE contains(level_1, 'Female')
    UNION ALL SELECT *, 'ethnicity', level_1 FROM counted WHERE NOT regexp_matches(level_1, 'Male|Female|Residents')
    UNION ALL SELECT *, 'age', level_2 FROM counted WHERE level_1 = 'Total Residents'
), changes AS (
    SELECT area_id, dimension, group_name,
        (sum(people) FILTER (census_year = first_year))::BIGINT AS first_people,
        (sum(people) FILTER (census_year = last_year))::BIGINT AS last_people,
        100.0::DOUBLE * (last_people - first_people) / first_people AS growth_pct
    FROM members
    WHERE first_year < last_year
    GROUP BY area_id, dimension, group_name
    HAVING first_people > 0 AND last_people IS NOT NULL
), findings AS (
    SELECT *, 'highest' AS finding, -growth_pct AS sort_key FROM changes
    UNION ALL SELECT *, 'lowest', growth_pct FROM changes
    UNION ALL SELECT *, 'unchanged', 0 FROM changes WHERE first_people = last_people
)
SELECT area_id, dimension, finding,
    (row_number() OVER (PARTITION BY area_id, dimension, finding ORDER BY sort_key, group_name))::INT AS place,
    group_name, first_people, last_people, growth_pct
FROM findings
QUALIFY place <= 2 OR finding = 'unchanged'

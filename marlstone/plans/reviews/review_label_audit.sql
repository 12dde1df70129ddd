WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM reviews) ON COLUMNS(*) INTO NAME column_name VALUE present
), classes AS (
    SELECT 'is_positive' AS column_name, count(*) FILTER (is_positive = 0) AS negatives,
        count(*) FILTER (is_positive = 1) AS positives
    FROM reviews
    UNION ALL
    SELECT 'human_tag', count(*) FILTER (human_tag = 0), count(*) FILTER (human_tag = 1) FROM reviews
)
SELECT column_name, present, total - present AS missing,
    missing / nullif(total, 0) AS missing_share, negatives, positives,
    positives / nullif(present, 0) AS positive_share
FROM (SELECT count(*) AS total FROM reviews), counts LEFT JOIN classes USING (column_name)
